"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns ``a`` and ``b``, both long): the
    component is the least node that can be reached.

    Alternates two steps until no link changes: every node hands its larger neighbours to its least
    neighbour, then its smaller ones. The graph turns into stars in a number of rounds that grows
    with the logarithm of its size. Neighbours are reduced to their least before they are sent,
    but all links of a node are joined with that in one task, unless adaptive execution splits it. An
    empty table gives an empty one; loops and repeats are allowed."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(least.select("a", F.col("least").alias("b")))
                       .where("a <> b").distinct(), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
