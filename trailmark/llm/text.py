"""Helpers shared by the text operators: words, lower case for A-Z only, and result columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.context import fresh_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: bytes | None) -> list[bytes]:
    """The runs of characters other than space and the control characters tab to carriage return.

    ``bytes.split`` divides at exactly these six; a null text has no words."""
    return text.split() if text else []


def spare_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(df: DataFrame, result: Column, fields: Iterable[str]) -> DataFrame:
    """``df`` with the named fields of a struct column; they replace columns of the same name."""
    packed = spare_name(df, "packed")
    out = df.withColumn(packed, result)
    return out.withColumns({f: F.col(packed)[f] for f in fields}).drop(packed)


#: Shuffle files go when the query that made them has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    What follows reads files that every executor can reach, so nothing before them runs again,
    also when executors are lost. The shuffle files behind them are no longer needed, and freed."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
