"""Streaming ingestion from a folder of message files: per-batch inference, empty batches,
corrupt payloads, and a restart from the checkpoint."""

from __future__ import annotations

import collections
import glob
import json
import os
import tempfile
import time

from trailmark.sources.documents import DocumentStore
from trailmark.sources.messages import MESSAGE_SCHEMA, read_landed_messages
from trailmark.operators.documents import any_documents, document_json, document_text
from trailmark.streaming.ingest import (IDENTIFIED_DOCUMENT, infer_documents, ingest_identified_stream,
                                        ingest_json_stream, ingest_restaurant_stream, start)

# Made-up message batches: shapes drift between batches, one batch has only null/blank payloads.
BATCHES = [
    [('{"a": 1}',), ('{"b": "x"}',)],
    [(None,), ("  ",)],
    [('[{"a": 2.5}, {"c": [1, 2]}]',), ("{broken",)],
    [('{"name": "R", "address": {"zipcode": 501}}',), ("{'a': 'q'}",)],
]


def land(spark, root, k, rows, offset):
    data = [("t", 0, offset + i, None, v, None) for i, (v,) in enumerate(rows)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/part-{k:04d}")
    time.sleep(0.05)


def expected_docs():
    out = []
    for batch in BATCHES:
        for (v,) in batch:
            if v is None or not v.strip():
                continue
            try:
                parsed = json.loads(v.replace("'", '"'))
            except json.JSONDecodeError:
                out.append({"_corrupt_record": v})
                continue
            out.extend(parsed if isinstance(parsed, list) else [parsed])
    return out


def canonical(doc):
    """Numbers and number-like strings compare by value; keys sorted."""
    if isinstance(doc, dict):
        return tuple(sorted((k, canonical(v)) for k, v in doc.items() if v is not None))
    if isinstance(doc, list):
        return tuple(canonical(v) for v in doc)
    if isinstance(doc, str):
        try:
            return float(doc)
        except ValueError:
            return doc
    if isinstance(doc, (int, float)):
        return float(doc)
    return doc


def test_json_stream_with_restart(spark):
    root = tempfile.mkdtemp()
    landing = os.path.join(root, "landing")
    offset = 0
    for k, rows in enumerate(BATCHES[:2]):
        land(spark, landing, k, rows, offset)
        offset += len(rows)
    sink = DocumentStore("json", os.path.join(root, "sink"))
    checkpoint, staging = os.path.join(root, "ckpt"), os.path.join(root, "stage")
    q = ingest_json_stream(read_landed_messages(spark, f"{landing}/*"), sink, checkpoint, staging,
                           available_now=True)
    q.awaitTermination(120)
    for k, rows in enumerate(BATCHES[2:], start=2):
        land(spark, landing, k, rows, offset)
        offset += len(rows)
    q = ingest_json_stream(read_landed_messages(spark, f"{landing}/*"), sink, checkpoint, staging,
                           available_now=True)
    q.awaitTermination(120)
    batches = [d for d in os.listdir(os.path.join(root, "sink")) if d.startswith("batch-")]
    assert len(batches) == 3
    got = collections.Counter(canonical(json.loads(r.doc))
                              for r in document_json(sink.read(spark)).collect())
    assert got == collections.Counter(canonical(d) for d in expected_docs())


def test_batches_without_any_field_do_not_stop_the_stream(spark):
    """Batches of only malformed payloads, only empty objects or only empty arrays (made up for the
    test) are stored like others, and so is what comes after them."""
    root = tempfile.mkdtemp()
    landing = os.path.join(root, "landing")
    batches = [[("{broken",), ('{"a":1} and more',), ('{"a":1}{"b":2}',), ("[null]",)], [("{}",), ("[{}, {}]",)],
               [("[]",)], [('{"a": 1}',)]]
    sink = DocumentStore("json", os.path.join(root, "sink"))
    for k, rows in enumerate(batches):
        land(spark, landing, k, rows, 10 * k)
        q = ingest_json_stream(read_landed_messages(spark, f"{landing}/*"), sink, os.path.join(root, "ckpt"),
                               os.path.join(root, "stage"), available_now=True)
        q.awaitTermination(120)
        assert q.exception() is None
    schema = "a long, _corrupt_record string"
    got = collections.Counter((r.a, r._corrupt_record) for r in sink.read(spark, schema).collect())
    assert got == collections.Counter({**{(None, v): 1 for (v,) in batches[0]}, (None, None): 3, (1, None): 1})


def test_restaurant_stream_declared_shape(spark):
    root = tempfile.mkdtemp()
    landing = os.path.join(root, "landing")
    land(spark, landing, 0, BATCHES[3] + BATCHES[2], 0)
    sink = DocumentStore("json", os.path.join(root, "sink"))
    q = ingest_restaurant_stream(read_landed_messages(spark, f"{landing}/*"), sink,
                                 os.path.join(root, "ckpt"), available_now=True)
    q.awaitTermination(120)
    rows = sink.read(spark, "topic string, msg_partition int, msg_offset long, element int, "
                            "address struct<building:string,coord:array<double>,street:string,"
                            "zipcode:string>, borough string, cuisine string, name string").collect()
    assert [(r.msg_offset, r.element, r.name, r.address.zipcode) for r in rows] == [(0, 0, "R", "501")]


def without_nulls(v):
    if isinstance(v, dict):
        return {k: without_nulls(x) for k, x in sorted(v.items()) if x is not None}
    return [without_nulls(x) for x in v] if isinstance(v, list) else v


def test_documents_of_any_shape(spark):
    """Made-up payloads with names that differ in case, nulls at any level, and text that looks like JSON."""
    sound = [{"Name": "a"}, {"name": "b", "Name": None}, {}, {"b": {"z": None, "y": {"x": None}}, "a": [None, {"q": None}]},
             {"a": "b", ":null": 1, "c": None}, {"t": '\\":null,', "u": '",}', "n": None}, {"a": None, "b": None}, {"é": "中🎉", "k": [1, 2.5, True]}]
    broken = ["{", "[1]", "[{}, null]", "null", "12", '"x"', '{"a":1},"end"]xyz', '{"a":1} {"b":2}', "[{}] ]"]
    payloads = [json.dumps(x) for x in sound] + broken + ["[]", "", " \n", None, "{'a': 'q'}", '[{"a":1},{"A":null,"b":"x"}]']
    want = ([(k, 0, without_nulls(x)) for k, x in enumerate(sound)]
            + [(len(sound) + k, 0, {"_corrupt_record": x}) for k, x in enumerate(broken)])
    last = len(payloads)
    want += [(last - 2, 0, {"a": "q"}), (last - 1, 0, {"a": 1}), (last - 1, 1, {"b": "x"})]
    df = spark.createDataFrame([("t", 0, k, v) for k, v in enumerate(payloads)], "topic string, msg_partition int, msg_offset long, value string")
    got = any_documents(df).withColumn("document", document_text("document")).collect()
    want = [(k, element, json.dumps(x, ensure_ascii=False, separators=(",", ":"))) for k, element, x in want]
    assert sorted((r.msg_offset, r.element, r.document) for r in got) == want


def test_a_topic_read_again_stores_nothing_twice(spark, tmp_path):
    offset = 0
    for k, rows in enumerate(BATCHES):
        land(spark, f"{tmp_path}/in", k, rows, offset)
        offset += len(rows)
    sink = DocumentStore("json", f"{tmp_path}/sink")
    seen = []
    for checkpoint in ("first", "second", "second"):
        q = ingest_identified_stream(read_landed_messages(spark, f"{tmp_path}/in/*"), sink, f"{tmp_path}/{checkpoint}", available_now=True)
        q.awaitTermination(120)
        assert q.exception() is None
        rows = sink.read(spark, IDENTIFIED_DOCUMENT, in_folders=True).collect()
        assert all(r.document_id == f"{r.topic}/{r.msg_partition}/{r.msg_offset}/{r.element}" for r in rows)
        seen.append(sorted(r.document_id for r in rows))
        assert collections.Counter(canonical(json.loads(r.document)) for r in rows) == collections.Counter(canonical(d) for d in expected_docs())
    assert seen[0] == seen[1] == seen[2] and len(set(seen[0])) == len(seen[0])


def test_field_names_that_differ_only_in_case(spark, tmp_path):
    """Made-up documents; nested names differ in case too."""
    docs = [{"Name": "a", "x": {"K": 1}}, {"name": "b", "x": {"k": 2}}, {"Name": "c", "name": "d"}]
    values = spark.createDataFrame([(json.dumps(d),) for d in docs], "value string")
    got = document_json(infer_documents(values, "value", f"{tmp_path}/staged")).collect()
    assert sorted((json.loads(r.doc) for r in got), key=str) == sorted(docs, key=str)
    land(spark, f"{tmp_path}/in", 0, [(json.dumps(d),) for d in docs], 0)
    sink = DocumentStore("json", f"{tmp_path}/sink")
    q = ingest_json_stream(read_landed_messages(spark, f"{tmp_path}/in/*"), sink, f"{tmp_path}/checkpoint", f"{tmp_path}/batches",
                           available_now=True)
    q.awaitTermination(120)
    assert q.exception() is None
    assert sorted((json.loads(r.doc) for r in document_json(sink.read(spark)).collect()), key=str) == sorted(docs, key=str)


def test_batches_are_limited_by_size(spark, tmp_path):
    """The number of batches doesn't depend on how many tasks have landed the files."""
    for k in range(6):
        land(spark, f"{tmp_path}/in", k, BATCHES[0], 2 * k)
    file = max(os.path.getsize(f) for f in glob.glob(f"{tmp_path}/in/*/*.parquet"))
    for limit, batches in ((1, 6), (3 * file, 2), (100 * file, 1)):
        sizes = []
        stream = read_landed_messages(spark, f"{tmp_path}/in/*", bytes_per_batch=limit)
        q = start(stream, lambda batch, _: sizes.append(batch.count()), f"{tmp_path}/checkpoint-{limit}", None, True, None)
        q.awaitTermination(120)
        assert q.exception() is None and sum(sizes) == 12 and len(sizes) == batches
