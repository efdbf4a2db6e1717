"""Line dedup against all pairs of lines."""

from __future__ import annotations

import difflib
import random
import re

import numpy as np
import pyarrow as pa

from trailmark.llm import fuzzy_lines
from trailmark.llm.fuzzy_lines import RADIUS, dedup_lines, differences, edit_similarity, least_hashes, measured_lines, normal_words, repeated_keys


def test_edit_similarity_equals_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.choices("abcd", k=rng.randrange(9))
        b = rng.choices("abcd", k=rng.randrange(9))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        ratio = 2 * best[-1][-1] / (len(a) + len(b)) if a or b else 1.0
        assert abs(edit_similarity(a, b, 0.3) - (ratio if ratio >= 0.3 - 1e-9 else 0)) < 1e-9


def test_keys_and_fingerprints_follow_the_common_words():
    rng = np.random.default_rng(4)
    a = rng.integers(-1 << 63, (1 << 63) - 1, (3000, 30))
    b = a.copy()
    b[:, :6] = b[:, :1] + 1  # one word six times
    (keys_a, prints_a), (keys_b, prints_b) = (least_hashes(x.ravel(), np.full(3000, 30)) for x in (a, rng.permuted(b, axis=1)))
    shared = (np.ascontiguousarray(keys_a).view(np.int32) == np.ascontiguousarray(keys_b).view(np.int32)).any(axis=1)
    assert shared.mean() > 0.95 and (shared & (differences(prints_a, prints_b) <= RADIUS)).mean() > 0.95
    assert (differences(prints_a[1:], prints_b[:-1]) > RADIUS).all()
    assert (differences(prints_a, least_hashes(rng.permuted(a, axis=1).ravel(), np.full(3000, 30))[1]) == 0).all()


def test_one_occurrence_of_alike_lines_stays(spark):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}{c}" for a in "btkm" for b in "aeiou" for c in ("rn", "ss", "lt")]
    base = [rng.choices(vocabulary, k=120) for _ in range(15)]
    docs = []
    for k in range(60):
        lines = []
        for _ in range(4):
            line = list(rng.choice(base))
            if rng.random() < 0.5:
                line[rng.randrange(120)] = rng.choice(vocabulary)
            lines.append(" ".join(line).capitalize() + rng.choice([".", " 12", " 7!"]))
        docs.append((k, "\n".join(["Title", *lines, ""]), "x"))
    docs += [(100, None, "x"), (101, "", "x"), (102, "Title\nTitle", "x"), (None, docs[0][1], "x"), (3, docs[3][1], "x")]
    got = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string, n_removed_lines string")).collect()
    assert len(got) == len(docs)
    by_id = {r.doc_id: r for r in got}
    assert by_id[100].text is None and by_id[101].text == "" and by_id[102].text == ""
    assert by_id[None].text == "" and by_id[None].n_removed_lines == 5
    assert by_id[0].text.count("\n") >= 2
    kept = [x for k in range(60) for x in by_id[k].text.split("\n") if len(x) > 10]
    plain = [re.sub(r"[^a-z]+", " ", x.lower()).split() for x in kept]
    assert len({tuple(x) for x in plain}) == len(plain)  # no exact copy is left
    assert len(kept) < 0.6 * len({tuple(re.sub(r"[^a-z]+", " ", x.lower()).split()) for d in docs[:60] for x in d[1].split("\n")})
    # nothing was lost: every line is close to one that stayed
    for _, text, _ in docs[:60]:
        for x in text.split("\n"):
            if len(x) > 10:
                w = re.sub(r"[^a-z]+", " ", x.lower()).split()
                assert any(difflib.SequenceMatcher(None, w, p, autojunk=False).ratio() > 0.9 for p in plain)
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_copies_are_found_at_any_length(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=6)) for _ in range(3000)]
    docs = []
    for k in range(600):
        line = rng.choices(vocabulary, k=rng.randrange(10, 41))
        docs.append((k, " ".join(line)))
        for at in rng.sample(range(len(line)), rng.choice([1, len(line) // 10, len(line) // 5])):
            line[at] = "other"
        docs.append((1000 + k, " ".join(line)))
    left = [r.doc_id for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect() if r.text]
    assert set(range(600)) <= set(left)
    assert len(left) < 600 + 0.03 * 600


def test_families_of_similar_lines_lose_no_links(spark):
    """Lines that differ from one pattern in 1 to 4 of 20 words, against a comparison of all pairs."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=6)) for _ in range(5000)]
    for changed in (1, 4):
        pattern, lines = rng.choices(vocabulary, k=20), []
        for _ in range(1200):
            line = list(pattern)
            for at in rng.sample(range(20), changed):
                line[at] = rng.choice(vocabulary)
            lines.append(line)
        group, sets = np.arange(1200), [set(line) for line in lines]
        for k, line in enumerate(lines):
            for other in range(k):
                if (group[other] != group[k] and len(sets[k] & sets[other]) >= 14
                        and edit_similarity([*map(str.encode, line)], [*map(str.encode, lines[other])], 0.8)):
                    group[group == group[other]] = group[k]
        repeats = 1200 - len(set(group.tolist()))
        docs = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id long, text string")
        found = sum(r.n_removed_lines for r in dedup_lines(docs).collect())
        assert repeats > 0 and 0.9 * repeats <= found <= repeats, (changed, found, repeats)


def test_large_groups_are_dealt_out_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "PART", 50)
    rng = random.Random(7)
    pattern = [f"word{chr(97 + k)}" for k in range(20)]
    docs = []
    for k in range(700):
        line = list(pattern)
        line[rng.randrange(20)] = "".join(rng.choices("abcdefghijklm", k=8))
        docs.append((k, " ".join(line)))
    left = [r.doc_id for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect() if r.text]
    assert left == [0]


def test_short_lines_and_lines_without_spaces(spark):
    chinese = "数据处理" * 12
    docs = [(1, f"All rights reserved.\nTable 1\n{chinese}\n--- 7"), (2, f"ALL RIGHTS RESERVED. \nTable 2\n{chinese}\n--- 7")]
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: "Table 2\n--- 7"}


def test_lines_are_measured_alike_in_any_company():
    rng = random.Random(3)
    lines = ["", "one two", "It's 5 o'clock, don't  go!", "\tÉté À Łódź\x00 und ΣΑΣ", "x" * 3000, "a b " * 700, "b a " * 700]
    lines += [" ".join(rng.choices(["ab", "abc", "b", "ß", "中文"], k=rng.randrange(9))) for _ in range(200)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 6))) for _ in range(100)] + ["", "\n\n"]
    want, got, known = [], [], {}
    for k, text in enumerate(texts):
        want += [(k, no, w) for no, line in enumerate(text.split("\n")) if (w := tuple(normal_words(line)))]
    together = measured_lines(texts, 2)
    for k, text in enumerate(texts):
        of_text, *alone = measured_lines([text], 2)
        got.append((of_text + k, *alone))
    for a, b in zip(together, zip(*got)):
        assert np.array_equal(a, np.concatenate(b))
    of_text, number, whole, long, prints = (x.tolist() for x in together)
    assert list(zip(of_text, number)) == [x[:2] for x in want]
    prints = iter(prints)
    for (_, _, words), code, is_long in zip(want, whole, long):
        assert is_long or len(words) == 1
        if is_long:
            assert known.setdefault(words, (code, fingerprint := next(prints))) == (code, fingerprint)
    assert len({code for code, _ in known.values()}) == len(known)


def test_words_of_one_letter_leave_other_lines_alone():
    # A letter's own hash is that of a small number, like the numbers that tell the lines of a text apart.
    lines = [f"{a} {b} {a} {c}" for a in "abcdefghij" for b in "klmnop" for c in "qrst"]
    alone = np.concatenate([measured_lines([line], 4)[4] for line in lines])
    assert np.array_equal(measured_lines(["\n".join(lines)], 4)[4], alone)


def test_only_keys_of_several_lines_go_on():
    shared = [1, 2, 2, 3, 4, 4, 4, 5, 6, 6]
    for size in range(1, 11):
        batches = [pa.record_batch({"shared": shared[k:k + size], "hash": list(range(k, min(k + size, 10)))}) for k in range(0, 10, size)]
        assert [x for b in repeated_keys(iter(batches)) for x in b.column("hash").to_pylist()] == [1, 2, 4, 5, 6, 8, 9]


def test_a_very_long_word_leaves_the_hashes_of_others_alone():
    text = b"ab " * (fuzzy_lines.PIECE // 3) + b"x" * (2 * fuzzy_lines.PIECE) + b" ab"
    starts, hashes = fuzzy_lines.word_hashes(text)
    assert len(starts) == fuzzy_lines.PIECE // 3 + 2 and hashes[-1] == hashes[0] == fuzzy_lines.word_hashes(b"ab")[1][0]
