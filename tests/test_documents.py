"""Nested documents, JSON payloads and document collections."""

from __future__ import annotations

import json
import os
import tempfile

from conftest import data_dir
from trailmark.operators.documents import (corrupt_messages, document_json, flatten_restaurants,
                                           nest_restaurants, parse_restaurants)
from trailmark.sources.documents import DocumentStore
from trailmark.streaming.ingest import infer_documents


def test_flatten_then_nest_round_trip(spark):
    r = spark.read.parquet(f"{data_dir('odd')}/restaurants.parquet")
    nested = nest_restaurants(flatten_restaurants(r))
    by_id = {x.restaurant_id: x for x in nested.collect()}
    for row in r.collect():
        a, b = row.address, by_id[row.restaurant_id].address
        if a is None or (a.building is None and a.street is None and a.zipcode is None
                         and (a.coord is None or all(v is None for v in a.coord[:2]))):
            continue
        assert (a.building, a.street, a.zipcode) == (b.building, b.street, b.zipcode)
        if a.coord is not None and len(a.coord) >= 2:
            assert list(b.coord) == list(a.coord[:2])


def test_inferred_json_payloads(spark):
    # Five made-up payload lines: an object, a second shape, an array, a malformed one, a blank.
    values = ['{"b":1,"a":{"x":[1,2.5]}}', '{"b":"z"}', '[{"b":3},{"b":4}]', "{oops", ""]
    df = spark.createDataFrame([(v,) for v in values if v.strip()], "value string")
    docs = infer_documents(df, "value", os.path.join(tempfile.mkdtemp(), "stage"))
    assert docs.columns == ["_corrupt_record", "a", "b"]
    got = sorted(r.doc for r in document_json(docs).collect())
    assert got == sorted(['{"a":{"x":[1.0,2.5]},"b":"1"}', '{"b":"z"}', '{"b":"3"}', '{"b":"4"}',
                          '{"_corrupt_record":"{oops"}'])


def test_corrupt_and_known_shape(spark):
    # Made-up messages: valid object, single-quoted object, array, scalar, truncated, blank, null.
    rows = [("t", 0, 0, '{"name":"A","address":{"zipcode":10075,"coord":[1,2]}}'),
            ("t", 0, 1, "{'name': 'B'}"),
            ("t", 0, 2, '[{"cuisine":"C"},{"other":1},{"name":"D"}]'),
            ("t", 0, 3, "123"),
            ("t", 0, 4, '{"name": "E"'),
            ("t", 0, 5, "   "),
            ("t", 0, 6, None)]
    df = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, value string")
    bad = sorted(r.msg_offset for r in corrupt_messages(df).collect())
    assert bad == [3, 4]
    parsed = {(r.msg_offset, r.element): r for r in parse_restaurants(df).collect()}
    assert sorted(parsed) == [(0, 0), (1, 0), (2, 0), (2, 2)]
    assert parsed[(0, 0)].address.zipcode == "10075"
    assert list(parsed[(0, 0)].address.coord) == [1.0, 2.0]
    assert parsed[(2, 2)].name == "D"


def test_collection_overwrite_and_append(spark):
    r = spark.read.parquet(f"{data_dir('odd')}/restaurants.parquet")
    cols = ["restaurant_id", "address", "borough", "cuisine", "name"]
    store = DocumentStore("json", os.path.join(tempfile.mkdtemp(), "coll"))
    store.overwrite(r.select(*cols))
    store.overwrite(r.select(*cols))
    back = store.read(spark, r.select(*cols).schema).select(*cols)
    assert sorted(back.collect()) == sorted(r.select(*cols).collect())
    store.append(r.select("restaurant_id", "cuisine", "name"))
    assert store.read(spark, r.select(*cols).schema).count() == 2 * r.count()


def test_document_json_sorted_and_unescaped(spark):
    df = spark.read.json(spark.sparkContext.parallelize(['{"b":"caf\\u00e9","a":null}']))
    assert [json.loads(r.doc) for r in document_json(df).collect()] == [{"b": "café"}]
    assert document_json(df).first().doc == '{"b":"café"}'
