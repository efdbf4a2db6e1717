"""Duplicate removal on a subset of columns, and raw line handling for delimited exports.

Every survivor is chosen with an aggregate (``min`` of a struct whose first fields are the order),
which Spark computes partially on the map side before the shuffle. A key that holds a large share
of the rows is therefore reduced to one row per map task before it moves, instead of being
gathered into one task the way a ``row_number`` window would gather it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order_by`` (ascending, nulls first). Null keys group
    together. Rows equal in key and order are assumed to be copies."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in list(order_by) + rest])).alias("_best")
    agg = df.groupBy(*keys).agg(packed)
    return agg.select(*[F.col(k) for k in keys],
                      *[F.col(f"_best.{c}").alias(c) for c in list(order_by) + rest]) \
        .select(*df.columns)


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, any of the key's rows (here: the least, which keeps the result stable
    across reruns and makes the operation idempotent)."""
    return first_per_key(df, keys, [c for c in df.columns if c not in keys])


def drop_repeats(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key`` where rows sharing it are copies of each other."""
    return df.dropDuplicates([key])


def drop_lines_equal_to(lines: DataFrame, line_col: str, header: DataFrame) -> DataFrame:
    """Remove every line equal, byte for byte, to the single value in ``header``.

    ``header`` is a one-row DataFrame (its size is fixed by construction), so the anti join
    broadcasts it and never shuffles the lines.
    """
    h = header.select(F.col(header.columns[0]).alias("_header"))
    return lines.join(F.broadcast(h), F.col(line_col) == F.col("_header"), "left_anti")


def first_line(lines: DataFrame, line_col: str, order_by: Sequence[str]) -> DataFrame:
    """A one-row DataFrame with the first line by ``order_by`` (a global partial aggregate)."""
    best = F.min(F.struct(*[F.col(c) for c in order_by], F.col(line_col)))
    return lines.agg(best.alias("_b")).select(F.col(f"_b.{line_col}").alias("header"))


def split_fields(line: str | Column, count: int = 2) -> list[Column]:
    """The first ``count`` comma-separated fields of a line, split at every comma with no
    quoting or trimming; a missing field is null."""
    c = F.col(line) if isinstance(line, str) else line
    parts = F.split(c, ",", -1)
    return [F.get(parts, i) for i in range(count)]
