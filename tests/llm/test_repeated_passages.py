"""Removed passages against a plain search for every window."""

from __future__ import annotations

import random

import pytest

from trailmark.llm import repeated_passages
from trailmark.llm.repeated_passages import remove_repeated


def plain(docs, size=50):
    first = {}
    for key, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            w = data[i:i + size]
            first[w] = min(first.get(w, key), key)
    for key, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if first[data[i:i + size]] < key:
                gone[i:i + size] = b"\1" * size
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        yield key, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_search(spark, seed, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 700)  # so that texts are divided
    rng = random.Random(seed)
    some = lambda n: "".join(rng.choices("ab é\n" if seed == 1 else "abcdefgh öü ", k=n))
    passages = [some(n) for n in (30, 49, 50, 51, 80, 200, 900)]
    docs = []
    for key in range(90):
        parts = []
        for _ in range(rng.randrange(6)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += [p if rng.random() < 0.5 else p[a:a + 120], some(rng.randrange(60))]
        docs.append((key, "".join(parts)))
    docs += [(90, None), (91, ""), (92, "a" * 3000), (93, "a" * 50), (94, docs[7][1]), (95, docs[7][1])]
    rng.shuffle(docs)
    rows = remove_repeated(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    got = {r.doc_id: (r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows}
    assert len(rows) == len(docs)
    for expected in plain(docs):
        assert got[expected[0]] == expected


def test_repeated_rows_null_keys_and_clashing_names(spark):
    text = "The same sentence stands in all of these documents, word for word."
    df = spark.createDataFrame([(2, text, "x"), (2, text, "x"), (2, text + "!", "x"), (None, text, "x"), (1, "short", "x")],
                               "doc_id long, text string, kept string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated(df).collect()) == [(0, len(text)), (1, 0), (2, 0), (2, 0), (2, 0)]
    assert remove_repeated(df.limit(0)).count() == 0


def test_common_phrases_alone_are_not_compared(spark, monkeypatch):
    kept = {}

    def stored(df, name):
        kept[name] = df.persist()
        return kept[name]

    monkeypatch.setattr(repeated_passages, "stored", stored)
    rng = random.Random(3)
    some = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    docs = [(k, some(40) + "on the other side of the river" + some(40)) for k in range(200)]
    assert remove_repeated(spark.createDataFrame(docs, "doc_id long, text string")).where("n_removed > 0").count() == 0
    compared = kept["sampled_passages"].selectExpr("coalesce(sum(windows), 0) AS n").first().n
    assert compared < 200  # fewer than one window a text; all that hold an anchor in the phrase would be thousands
