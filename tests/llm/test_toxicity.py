"""The chain model against enumeration, and held-out accuracy."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from trailmark.llm.toxicity import TrainingLimits, fit, marginals, score_toxicity, training_sample


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    scores, moves, lengths = rng.normal(size=(4, 5)), rng.normal(size=(2, 2)), np.array([5, 3, 1, 4])
    p, counts = marginals(scores, moves, lengths, count_moves=True)
    expected = np.zeros((2, 2))
    for row, n in enumerate(lengths):
        weight = {path: math.exp(sum(scores[row, t] * y for t, y in enumerate(path))
                                 + sum(moves[a, b] for a, b in zip(path, path[1:])))
                  for path in itertools.product((0, 1), repeat=int(n))}
        total = sum(weight.values())
        for t in range(n):
            assert abs(p[row, t] - sum(w for path, w in weight.items() if path[t]) / total) < 1e-9
        for path, w in weight.items():
            for a, b in zip(path, path[1:]):
                expected[a, b] += w / total
    assert np.allclose(counts, expected)


def test_held_out_accuracy_and_spans(spark):
    rng = random.Random(4)
    plain = [f"{a}{b}" for a in ("mo", "ta", "ri", "ke", "lu") for b in ("n", "sha", "rin", "do", "vel", "st")]
    rude = ["grobblix", "snarkwort"]  # made up for the test
    rows = []
    for k in range(600):
        found = rng.choices(plain, k=rng.randrange(20, 300))
        toxic = k % 4 == 0
        if toxic:
            for _ in range(rng.randrange(2, 8)):
                found[rng.randrange(len(found))] = rng.choice(rude) + rng.choice(["", "en", "s!"])
        rows.append((k, " ".join(found), int(toxic)))
    labelled = spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int")
    model = fit(*training_sample(labelled, labelled, TrainingLimits()))
    odd = [(1000, None, 0), (1001, "", 0), (1002, "\n", 0), (1003, "mon " * 5000 + "Grobblix snarkwort", 1)]
    df = spark.createDataFrame([(*r, "kept") for r in rows[400:] + odd + [rows[401]]], "doc_id long, text string, score int, other string")
    found = score_toxicity(df, model).collect()
    assert len(found) == 205 and all(0 <= r.score <= 1 and r.other == "kept" for r in found)
    right = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found if r.doc_id < 1000]
    assert sum(right) >= 0.97 * len(right)
    last = next(r for r in found if r.doc_id == 1003)
    assert [last.text[s["start"]:s["end"]] for s in last.toxic_spans] == ["Grobblix snarkwort"]
    assert all(r.score < 0.5 for r in found if 1000 <= r.doc_id < 1003)
    assert score_toxicity(df.limit(0), model).count() == 0


def test_sample_is_bounded_and_holds_each_text_once(spark):
    rows = [(k, f"text {k}", k % 3 == 0) for k in range(60)] + [(0, "text 0", True), (1, "x" * 200, False), (61, None, True), (None, "y", True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = df.select("doc_id", "toxic").distinct()
    texts, found = training_sample(df.drop("toxic"), labels, TrainingLimits(documents_per_class=7, max_characters=100))
    assert found == [0] * 7 + [1] * 7 and len(set(texts)) == 14
    assert all((int(t.split()[1]) % 3 == 0) == bool(y) for t, y in zip(texts, found))
    texts, found = training_sample(df.drop("toxic"), labels, TrainingLimits(max_characters=100))
    assert sorted(texts) == sorted({f"text {k}" for k in range(60)})


def test_one_class_only():
    assert fit([], []).weights == {} and fit(["a b"], [0]).weights == {}
