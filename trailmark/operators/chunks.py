"""Chunks of a user's time line, small enough for one task each.

Operators on users' histories work through chunks, a day of a user each, and carry what they need from chunk
to chunk. A crawler's day can hold a large part of all clicks, so such days are cut further, where their
clicks are: no chunk gets much more than its share of all clicks, unless they fall into the same second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A chunk may always hold so many clicks.
SMALL = 500_000
#: Beyond that, it may hold one click in so many. There are never more such days than this, so that their
#: cuts are a small table, known to every task.
SHARE = 10_000
#: A day is cut in so many pieces at most.
PIECES = 256


def with_chunks(clicks: DataFrame, user: str, sec: str, chunk_seconds: int) -> DataFrame:
    """``clicks`` with ``_chunk``, the second in which the click's chunk starts. Clicks of a user in the same
    second share a chunk, and chunks are in order of time. Neither the user nor the time may be null.

    Clicks are counted at once, before the result is asked for: chunks must be the same wherever the result is
    used, so they can't depend on when it is computed."""
    start = (F.floor(F.col(sec) / F.lit(chunk_seconds)) * chunk_seconds).cast("long")
    days = clicks.select(F.col(user).alias("_user"), F.col(sec).alias("_at"), start.alias("_chunk"))
    counts = days.groupBy("_user", "_chunk").agg(F.count("*").alias("_n"))
    limit = F.greatest(F.lit(SMALL), F.ceil(counts.agg(F.sum("_n")).scalar() / SHARE))
    large = counts.where(F.col("_n") > limit).select("_user", "_chunk", F.ceil(F.col("_n") / limit).alias("_pieces")).collect()
    clicks = clicks.withColumn("_chunk", start)
    if not large:
        return clicks

    spark = clicks.sparkSession
    kind = f"_user {clicks.schema[user].dataType.simpleString()}, _chunk long"
    large = F.broadcast(spark.createDataFrame(large, f"{kind}, _pieces long"))
    # Places with equal numbers of clicks between them, of which a day gets as many as it has pieces.
    places = F.percentile_approx("_at", [k / PIECES for k in range(1, PIECES)], 10_000)
    share = lambda k: F.floor(k * F.least("_pieces", F.lit(PIECES)) / PIECES)
    cuts = (days.join(large, ["_user", "_chunk"]).groupBy("_user", "_chunk", "_pieces").agg(places.alias("_cuts"))
            .select("_user", "_chunk", F.filter("_cuts", lambda x, k: share(k + 1) > share(k)).alias("_cuts"))).collect()
    cuts = spark.createDataFrame(cuts, f"{kind}, _cuts array<long>").withColumnRenamed("_user", user)
    last = F.array_max(F.filter("_cuts", lambda x: x <= F.col(sec)))
    return (clicks.join(F.broadcast(cuts), [user, "_chunk"], "left")
            .withColumn("_chunk", F.coalesce(last, F.col("_chunk"))).drop("_cuts"))
