"""Micro-batch ingestion of JSON messages into document collections.

Each micro-batch keeps only the payloads, skips the batch when it holds none, parses them, and
stores the documents with a per-batch write that a replay overwrites. Progress is checkpointed,
so a stopped query restarts after its last committed batch: nothing is skipped, and a batch that
was running when the query stopped is written again in place rather than twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailmark.context import with_exact_names
from trailmark.operators.documents import (any_documents, document_text, is_blank, is_json_document,
                                           parse_restaurants)
from trailmark.sources.documents import UNREADABLE_DOCUMENT, DocumentStore

# Separator between staged payloads. Raw control characters are not valid inside JSON text, so
# a payload cannot contain it unless it is corrupt anyway; payloads may contain line breaks.
RECORD_SEPARATOR = "\u001e"

TRIGGER_SECONDS = 2


def infer_documents(values: DataFrame, value: str, staging: str) -> DataFrame:
    """Parse a set of JSON payloads as one batch of documents with one inferred schema.

    An object gives one document and an array of objects one per element; anything else, also text
    after the first value, gives a document holding only ``_corrupt_record``. The sound payloads are
    staged as text separated by RECORD_SEPARATOR and read back with Spark's JSON reader, which infers
    the schema over all of them. Everything stays in the JVM; the staging folder is below the shared
    checkpoint folder.
    """
    corrupt = F.to_json(F.struct(F.col(value).alias("_corrupt_record")))
    texts = values.select(F.when(is_json_document(value), F.col(value)).otherwise(corrupt).alias("value"))
    texts.write.mode("overwrite").option("lineSep", RECORD_SEPARATOR).text(staging)
    docs = (with_exact_names(values.sparkSession).read.option("lineSep", RECORD_SEPARATOR)
            .option("allowSingleQuotes", "true").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", UNREADABLE_DOCUMENT).json(staging))
    if docs.columns:
        return docs
    # Only documents without fields, or none: the reader has no column to hold them.
    elements = F.from_json("value", "array<struct<none:string>>", {"allowSingleQuotes": "true"})
    return texts.select(F.explode(elements)).select(F.lit(None).cast("string").alias("_corrupt_record"))


def payloads(messages: DataFrame, value: str = "value") -> DataFrame:
    """Message values as text, without null or blank ones; key, topic and offset dropped."""
    return messages.select(F.col(value).cast("string").alias("value")).where(~is_blank("value"))


def ingest_json_stream(messages: DataFrame, sink: DocumentStore, checkpoint: str,
                       staging_root: str, trigger_seconds: int | None = TRIGGER_SECONDS,
                       available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start a query that appends each micro-batch's documents to ``sink``, inferring each batch's
    schema afresh."""

    def store(batch: DataFrame, batch_id: int) -> None:
        values = payloads(batch).persist()
        try:
            if values.isEmpty():
                return
            docs = infer_documents(values, "value", f"{staging_root}/batch-{batch_id:012d}")
            sink.write_batch(docs, batch_id)
        finally:
            values.unpersist()

    return start(messages, store, checkpoint, trigger_seconds, available_now, query_name)


def ingest_restaurant_stream(messages: DataFrame, sink: DocumentStore, checkpoint: str,
                             trigger_seconds: int | None = TRIGGER_SECONDS,
                             available_now: bool = False,
                             query_name: str | None = None) -> StreamingQuery:
    """Start a query that parses each micro-batch against the restaurant shape (no inference)
    and appends the candidates, keyed by topic, partition, offset and element, to ``sink``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        sink.write_batch(parse_restaurants(batch), batch_id)

    return start(messages, store, checkpoint, trigger_seconds, available_now, query_name)


#: Message offsets that share a folder of a document collection.
OFFSETS_PER_FOLDER = 1_000_000
IDENTIFIED_DOCUMENT = ("document_id string, topic string, msg_partition int, msg_offset long, element int, "
                       "document string, offset_block long")


def identified_documents(messages: DataFrame) -> DataFrame:
    """The documents in a topic's messages with an id made of topic, partition, offset and element, which is
    the same on every reading. Each document is compact JSON text."""
    docs = any_documents(messages).withColumn("document", document_text("document"))
    return docs.select(F.concat_ws("/", "topic", "msg_partition", "msg_offset", "element").alias("document_id"),
                       "topic", "msg_partition", "msg_offset", "element", "document",
                       F.floor(F.col("msg_offset") / OFFSETS_PER_FOLDER).alias("offset_block"))


def ingest_identified_stream(messages: DataFrame, sink: DocumentStore, checkpoint: str,
                             trigger_seconds: int | None = TRIGGER_SECONDS, available_now: bool = False,
                             query_name: str | None = None) -> StreamingQuery:
    """Start a query that stores every document of a topic under its id.

    A document that is read again is not stored again, even when the topic is read anew from its first
    offset because the checkpoint was lost."""

    def store(batch: DataFrame, batch_id: int) -> None:
        docs = identified_documents(batch).persist()
        try:
            if not docs.isEmpty():
                sink.put(docs, "document_id", ["topic", "msg_partition"], "offset_block")
        finally:
            docs.unpersist()

    return start(messages, store, checkpoint, trigger_seconds, available_now, query_name)


def start(messages: DataFrame, fn, checkpoint: str, trigger_seconds: int | None,
          available_now: bool, query_name: str | None) -> StreamingQuery:
    """Start a query that calls ``fn`` with every micro-batch and its number."""
    writer = messages.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()

