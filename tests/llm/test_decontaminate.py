"""Test passages in documents, against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from trailmark.llm.decontaminate import measure_contamination, without_contaminated, without_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, benchmark):
    own, hit, items = words(text), set(), set()
    for item, passage in benchmark:
        w = words(passage)
        size = min(13, len(w))
        for k in range(len(w) - size + 1) if w else ():
            for p in range(len(own) - size + 1):
                if own[p:p + size] == w[k:k + size]:
                    hit.update(range(p, p + size))
                    items.add(str(item))
    return len(own), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(own)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    vocabulary = ["Été", "x1", "The", "of", "Ünd", "7", "tail", "zebra", "kilo"]
    some = lambda n: " ".join(rng.choices(vocabulary, k=n))
    benchmark = [(k, some(rng.choice([3, 12, 13, 14, 30]))) for k in range(12)] + [(3, some(20)), (50, None), (51, "--")]
    benchmark.append((60, benchmark[4][1]))
    texts = [None, "", "?!", "the"]
    for _ in range(40):
        passage = rng.choice(benchmark[:12])[1]
        texts.append(f"«{some(rng.choice([0, 20, 400]))} - {passage.upper().replace('É', 'é')},\n{some(9)}")
        texts.append(f"{some(5)} {passage}. {passage} {some(30)}")
    texts += [texts[5], "kilo " * 3000 + benchmark[2][1]]
    return (benchmark, texts, spark.createDataFrame(benchmark, "item_id long, text string"),
            spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


@pytest.mark.parametrize("limit", [50_000, 5])
def test_hits_equal_plain_search(tables, limit):
    benchmark, texts, items, docs = tables
    rows = measure_contamination(docs, items, set_limit=limit).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == plain(texts[r.doc_id], benchmark), r.doc_id


def test_removal(tables):
    benchmark, texts, items, docs = tables
    kept = {r.doc_id for r in without_contaminated(docs, items).collect()}
    assert kept == {k for k, t in enumerate(texts) if not plain(t, benchmark)[3]}


def test_span_removal_keeps_the_rest(spark):
    items = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(13)))], "item_id long, text string")
    text = "(Before: a) " + ", ".join(f"W{k}" for k in range(13)) + "! And After."
    docs = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (3, "Stays.", "c")], "doc_id long, text string, items string")
    assert {r.doc_id: r.text for r in without_spans(docs.drop("items"), items).collect()} == {
        1: "(Before: a) And After.", 2: None, 3: "Stays."}
    assert measure_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert measure_contamination(docs.limit(0), items).count() == 0
