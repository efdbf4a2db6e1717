"""Jobs over JSON messages landed from a topic (``messages``).

A message is ``topic, msg_partition, msg_offset, msg_key, value, msg_ts``; ``value`` is JSON text
of any shape: objects, arrays of objects, scalars, or malformed text; it may be empty or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark.context import fresh_path, fresh_table, read_table
from trailmark.operators.documents import corrupt_messages, document_json, parse_restaurants
from trailmark.sources import tables
from trailmark.streaming.ingest import infer_documents, payloads

KEY_COLUMNS = ["topic", "msg_partition", "msg_offset"]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed message table."""
    return read_table(spark, data_dir, "messages")


def inferred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payloads parsed as one batch with one inferred schema; each document as compact JSON
    with sorted keys and null fields omitted."""
    docs = infer_documents(payloads(messages(spark, data_dir)), "value",
                           fresh_path(spark, "json-staging"))
    return document_json(docs)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload is present but not one JSON object or array of objects, written
    to a quarantine table and read back."""
    bad = corrupt_messages(messages(spark, data_dir)).select(*KEY_COLUMNS, "value")
    table = fresh_table("message_quarantine")
    tables.overwrite_table(bad, table)
    return spark.table(table).select(*KEY_COLUMNS, "value")


def restaurant_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads parsed against the restaurant shape: one row per candidate document."""
    return parse_restaurants(messages(spark, data_dir))
