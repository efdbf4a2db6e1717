"""Message topics as streaming DataFrames.

On a cluster the topic is read with Spark's Kafka source from its earliest offsets; any source
that yields the columns ``topic, msg_partition, msg_offset, msg_key, value`` works, such as a
folder of landed message files read with the file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("topic string, msg_partition int, msg_offset bigint, msg_key string, "
                  "value string, msg_ts timestamp")


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to a Kafka topic; key and value become strings."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .options(**options).load())
    return raw.select(
        F.col("topic"), F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("msg_ts"))


def read_landed_messages(spark: SparkSession, path: str, files_per_batch: int = 1,
                         fmt: str = "parquet", bytes_per_batch: int | None = None) -> DataFrame:
    """Stream message files landed in ``path``, oldest first, ``files_per_batch`` per batch.

    With ``bytes_per_batch``, a batch takes files up to that size in all, and at least one. Each batch has a
    fixed cost, so this is the limit to set where many tasks land their files side by side."""
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).option(*limit).load(path)
