"""Cuts against a plain model, and the exact round trip."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from trailmark.llm.fill_in_middle import fill_in_middle, restored


def model(key, text):
    text = text or ""
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return text, "plain", len(units), None, None
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return f"<S>{s}<P>{p}<M>{m}", "spm", len(units), len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", "psm", len(units), len(p), len(m)


TEXTS = [None, "", " ", "\n\n\t ", "one", " one  two\r\n\x0bthree ", "a <P> b", "x < M <<S", "né à 🎉🎉 中文\x00 $1 \\E\\1 {3}",
         "<P", "line\nline\n\nline", "w " * 400_000, "🎉 x" * 3000]


def test_cuts_equal_the_model_and_can_be_undone(spark):
    docs = [(k, TEXTS[k % len(TEXTS)], "own", "x") for k in range(40 * len(TEXTS)) if k < 30 or k % len(TEXTS) != 11]
    docs += [(None, "null key here", "own", "x"), (3, "a b c", "own", "x"), (3, "a b c", "own", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, Output string, units string")
    got = fill_in_middle(df).withColumn("back", restored())
    assert got.columns == ["doc_id", "text", "units", "output", "form", "n_units", "prefix_chars", "middle_chars", "back"]
    rows = got.collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert tuple(r)[3:8] == model(r.doc_id, r.text)
        assert r.back == (r.text or "") and r.units == "x"
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_other_markers_and_empty_table(spark):
    df = spark.createDataFrame([(k, "a b c d e") for k in range(50)], "doc_id long, text string")
    marks = ("$0.", "\\s+", "(m)")
    cut = fill_in_middle(df, percent=100, markers=marks)
    assert cut.where((F.col("form") == "plain") | (restored(markers=marks) != "a b c d e")).count() == 0
    assert fill_in_middle(df.limit(0)).collect() == []
