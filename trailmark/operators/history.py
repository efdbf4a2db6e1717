"""Per-click history within a user's time line: the previous click, the rank, the n-th click.

A plain ``Window.partitionBy(user)`` sends each user's whole history to one task, which fails
when one crawler owns a large share of all clicks. These operators split every user's time line
into chunks (one UTC day by default, less where a day has very many clicks), compute within each (user, chunk), and correct the result
with a prefix over the per-chunk summaries: one row per chunk, not one per click.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.time import epoch_seconds
from trailmark.operators.chunks import with_chunks
from trailmark.operators.sessions import DAY_SECONDS


def _chunked(df: DataFrame, user: str, ts: str, chunk_seconds: int) -> DataFrame:
    sec = epoch_seconds(ts, df.schema[ts].dataType)
    clicks = df.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).withColumn("_sec", sec)
    return with_chunks(clicks, user, "_sec", chunk_seconds).drop("_sec")


def _chunk_prefix(chunked: DataFrame, user: str, ts: str, order_by: Sequence[str] = (),
                  carry: Sequence[str] = ()) -> DataFrame:
    """Per (user, chunk): clicks in earlier chunks, and the time (and ``carry`` columns) of the
    last click of the previous chunk."""
    order = F.struct(F.col(ts), *[F.col(c) for c in order_by])
    stats = chunked.groupBy(user, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.max(ts).alias("_last_ts"),
        *[F.max_by(F.col(c), order).alias(f"_last_{c}") for c in carry])
    w = Window.partitionBy(user).orderBy("_chunk")
    return stats.select(
        user, "_chunk", "_n",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lag("_last_ts").over(w).alias("_prev_chunk_ts"),
        *[F.lag(f"_last_{c}").over(w).alias(f"_prev_chunk_{c}") for c in carry])


def _with_leading_state(chunked: DataFrame, state: DataFrame, user: str, ts: str,
                        order_by: Sequence[str]) -> tuple[DataFrame, Window]:
    """Add each chunk's state as one extra row that sorts before the chunk's clicks.

    A window partitioned by (user, chunk) then reads the state with ``first`` over a running
    frame, so the clicks are exchanged and sorted once; a join would sort them twice.
    """
    rows = chunked.withColumn("_state_row", F.lit(False)).unionByName(
        state.withColumn("_state_row", F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy(user, "_chunk").orderBy(
        F.col("_state_row").desc(), F.col(ts), *[F.col(c) for c in order_by])
    return rows, w


def with_previous_click(df: DataFrame, user: str, ts: str, order_by: Sequence[str] = (),
                        prev_col: str = "prev_click_ts", carry: Sequence[str] = (),
                        chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the time of the same user's previous click (null for the first), and for each column
    ``c`` in ``carry`` that click's value as ``prev_<c>``; rows with a null user or time are
    dropped. ``user`` may be any grouping key, such as a session id."""
    chunked = _chunked(df, user, ts, chunk_seconds)
    prefix = _chunk_prefix(chunked, user, ts, order_by, carry).select(
        user, "_chunk", "_prev_chunk_ts", *[f"_prev_chunk_{c}" for c in carry])
    rows, w = _with_leading_state(chunked, prefix, user, ts, order_by)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The first click of a chunk has only the state row before it: take the previous chunk's.
    in_chunk = F.lag("_state_row").over(w) == F.lit(False)
    out = rows.select(
        "*",
        F.when(in_chunk, F.lag(ts).over(w)).otherwise(F.first("_prev_chunk_ts").over(upto))
        .alias(prev_col),
        *[F.when(in_chunk, F.lag(c).over(w)).otherwise(F.first(f"_prev_chunk_{c}").over(upto))
          .alias(f"prev_{c}") for c in carry]).where(~F.col("_state_row"))
    return out.select(*df.columns, prev_col, *[f"prev_{c}" for c in carry])


def with_click_rank(df: DataFrame, user: str, ts: str, rank_col: str = "click_rank",
                    chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add 1 + the number of the user's clicks with a strictly earlier time: equal times share a
    rank and the next rank skips (1, 1, 3)."""
    chunked = _chunked(df, user, ts, chunk_seconds)
    prefix = _chunk_prefix(chunked, user, ts).select(user, "_chunk", "_before")
    rows, w = _with_leading_state(chunked, prefix, user, ts, ())
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The state row ranks first in its chunk, so a click's rank within the chunk is one less.
    rank = F.rank().over(w) - 1 + F.first("_before").over(upto)
    out = rows.select("*", rank.cast("int").alias(rank_col)).where(~F.col("_state_row"))
    return out.select(*df.columns, rank_col)


def nth_click(df: DataFrame, user: str, ts: str, order_by: Sequence[str], n: int,
              chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Each user's n-th click in (time, tie-break) order; users with fewer clicks give no row.

    Only the one chunk per user that holds click n is numbered.
    """
    chunked = _chunked(df, user, ts, chunk_seconds)
    prefix = _chunk_prefix(chunked, user, ts)
    target = prefix.where((F.col("_before") < n) & (F.col("_before") + F.col("_n") >= n)) \
        .select(user, "_chunk", "_before")
    w = Window.partitionBy(user, "_chunk").orderBy(F.col(ts), *[F.col(c) for c in order_by])
    out = (chunked.join(target, [user, "_chunk"], "inner")
           .withColumn("_pos", F.row_number().over(w) + F.col("_before"))
           .where(F.col("_pos") == n))
    return out.select(*df.columns)
