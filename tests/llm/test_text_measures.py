"""URL verdicts, word pieces, byte-level BPE and quality rules against plain versions."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from trailmark.llm import byte_bpe, token_counts
from trailmark.llm.jobs import URL_RULES
from trailmark.llm.quality_rules import QualityRules, clean_documents, judge_quality
from trailmark.llm.url_filter import filter_urls

ODD = [None, "", " ", "\n\n", "a", "aaa aaaa", "   x", "it's 12345,67!", "Éé ß 漢字 👍🏽", "\x00\x1c", "word " * 3000, "z" * 5000, "ab" * 4000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    parts = ["the", " of", "tion", "\n", "  ", "é", "'ll", "42", "—", "aaaa", " Zürich", "\t", "!?", "den"]
    return ODD + ["".join(rng.choices(parts, k=rng.randrange(1, 80))) for _ in range(400)] + ["a"]


def test_urls(spark):
    cases = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no scheme/porn": ("", "", None, "block"),
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://example.org": ("example.org", "", None, "allow"),
        "https://x.com/de/?q=/fr/": ("x.com", "/de/", "com/de/", "block"), "https://x.com#/de/": ("x.com", "", None, "allow"),
        "https://x.net/porn-1": ("x.net", "/porn-1", None, "block"), "https://x.net/pornography": ("x.net", "/pornography", None, "allow"),
        "https://x.net/sussex/adult/adult": ("x.net", "/sussex/adult/adult", None, "allow"),
        "https://poker.x.net/CASINO": ("poker.x.net", "/CASINO", None, "block"), "https://x.com/fr/porn": ("x.com", "/fr/porn", "com/fr/", "allow"),
    }
    df = spark.createDataFrame([(u, "x") for u in cases] + [("https://x.net/porn-1", "x")], "url string, verdict string")
    rows = filter_urls(df, URL_RULES).collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url], r.url
    assert filter_urls(df.limit(0), URL_RULES).count() == 0


def test_unwanted_urls_of_each_category(spark):
    blocked = ["casinos.net/a", "best-odds.net/bets", "cheapest.net/pills", "x.net/sexy/webcams", "x.net/payday-loans",
               "banners.net/tracker", "spam.net/backlinks", "x.net/xanax"]
    allowed = ["x.net/loan/loans", "x.net/adult-education", "x.net/farms", "x.net/drugs", "x.net/essex/classic"]
    df = spark.createDataFrame([(f"https://{u}",) for u in blocked + allowed], "url string")
    assert [r.verdict for r in filter_urls(df, []).collect()] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_piece_counts(spark, texts):
    pieces = ["a", "b", "c", " ", " a", "ab", "abc", "bca", " abca", "cab", "bcab", "abcabc"]
    rng = random.Random(2)
    words = ["".join(rng.choices("abc", k=rng.randrange(1, 14))) for _ in range(500)] + ["xa"]

    def greedy(word):
        n, at = 0, 0
        while at < len(word):
            found = max((p for p in pieces if word.startswith(p, at)), key=len, default=None)
            if not found:
                return 1
            n, at = n + 1, at + len(found)
        return n

    rows = token_counts.count_tokens(spark.createDataFrame([(w,) for w in words], "text string"), [p.encode() for p in pieces]).collect()
    assert [(r.n_words, r.n_tokens) for r in rows] == [(1, greedy(" " + w)) for w in words]
    every = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = set(every)
    for r in token_counts.count_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), every).collect():
        n = 0
        for word in (r.text or "").encode().split():
            word, at = b" " + word, 0
            while at < len(word):
                at = max(end for end in range(at + 1, min(len(word), at + 130) + 1) if word[at:end] in known)
                n += 1
        assert r.n_tokens == n


def test_byte_bpe(spark, texts, monkeypatch):
    monkeypatch.setattr(byte_bpe, "VOCABULARY_WORDS", 50)
    ranks = byte_bpe.read_ranks()
    model = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, decoded int")
    rows = byte_bpe.encode_and_decode(df, ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == model.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    apart = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks).collect()
    assert [(r.token_ids, r.decoded) for r in apart] == [(r.token_ids, r.decoded) for r in rows]


def test_token_ids_are_handed_on_in_small_batches():
    ranks = byte_bpe.read_ranks()
    texts = pa.array([f"{k} words " * 100 for k in range(3000)])
    batches = list(byte_bpe.encode_texts([texts, texts.slice(0, 0)], ranks))
    longest = max(len(ids) for batch in batches for ids in batch)
    assert sum(map(len, batches)) == len(texts) and len(batches) > 1
    assert max(len(batch.values) for batch in batches) < byte_bpe.PIECE + longest


def test_quality_figures(spark, texts):
    for r in judge_quality(spark.createDataFrame([(t, None, 5) for t in texts], "text string, source string, kept int")).collect():
        t = r.text or ""
        space = " \t\n\v\f\r"
        words = t.encode().split()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
        lines = [x for x in t.split("\n") if x.strip(space)]
        assert r.n_words == len(words) and r.word_chars == sum(c not in space for c in t)
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in t) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len({k + i for k, w in enumerate(windows) if w in twice for i in range(5)})
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and (r.kept <= (not r.base_failed))


def test_lines_that_many_documents_share(spark):
    rng = random.Random(3)
    some = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice = "Subscribe to our newsletter for more of this and that 2024"
    copied = f"{some(20)}\n{some(30)}\n{some(25)}"
    docs = [(k, f"{notice}\n{some(2)}", "a") for k in range(10)] + [(k, f"{some(40)}\n{notice.upper()}", "a") for k in range(10, 20)]
    docs += [(k, copied, "a") for k in range(20, 60)] + [(60, f"{notice}\n{some(2)}", "b")]
    rows = judge_quality(spark.createDataFrame(docs, "doc_id long, text string, source string"), QualityRules(max_documents=8)).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(10))
    assert all(r.n_boilerplate_words == 11 for r in rows if r.doc_id < 20)


def test_documents_with_many_shared_lines_count_each(spark):
    rng = random.Random(6)
    some = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu = [some(6) for _ in range(20)]
    docs = [(k, "\n".join([*menu, some(8)]), "a") for k in range(100)]
    docs += [(100, "\n".join(menu), "a"), (101, "\n".join(menu[:9]), "a")]
    article = [some(12) for _ in range(10)]
    for k in range(200, 260):  # near copies, each with one word changed
        lines = [x.split() for x in article]
        rng.choice(lines)[rng.randrange(12)] = some(1)
        docs.append((k, "\n".join(map(" ".join, lines)), "a"))
    rows = judge_quality(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(102))
    assert all(r.n_boilerplate_words == 120 for r in rows if r.doc_id < 101)


def test_own_lines_that_begin_like_shared_ones(spark):
    rng = random.Random(8)
    some = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu = ["Read more about our services", *[some(5) for _ in range(10)]]
    docs = [(k, "\n".join([*menu, f"Read more about our {some(9)}"]), "a") for k in range(200)]
    docs += [(k, "\n".join([*menu[:k - 300], some(80)]), "a") for k in range(300, 311)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in judge_quality(df).collect()}
    assert {k for k, r in rows.items() if not r.kept} == set(range(200))
    # Documents per line by brute force: all of the menu is above the limit, and nothing else.
    for k, text, _ in docs:
        lines = text.split("\n")
        often = [x for x in lines if sum(x in t.split("\n") for _, t, _ in docs) > 20]
        assert rows[k].n_boilerplate_words == sum(len(x.split()) for x in often)


def test_boilerplate_is_taken_out_of_kept_texts(spark):
    rng = random.Random(9)
    some = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice = "All rights reserved 2024, or else\t"
    bodies = [f"{some(30)}\n\n{some(9)}" for _ in range(30)]
    docs = [(k, f"{notice.upper() if k % 2 else notice}\n{t}", "a", 1, 7) for k, t in enumerate(bodies)]
    docs += [(50, f"{notice}\n{some(40)}", "b", 1, 7), (None, f"{some(20)}\n{notice}", None, 1, 7), (51, None, "a", 1, 7), (52, "few words", "a", 1, 7)]
    docs += [docs[0], docs[0], (60, f"{notice}\n{some(1)}", "a", 1, 7)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, kept int, n_chars int")
    rows = clean_documents(df, length="n_chars").collect()
    want = [(k, bodies[k], "a", 1, len(bodies[k])) for k in [0, 0, *range(30)]] + docs[30:32]
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)
    assert clean_documents(df.limit(0)).columns == df.columns and clean_documents(df.limit(0)).count() == 0
