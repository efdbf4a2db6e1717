"""Benchmark decontamination: find and remove test passages in training texts.

A passage is a window of 13 consecutive words of a benchmark item, in lower case and without
punctuation; a shorter item is one window. The windows form a set that is sent to all executors after
its size was checked. While a document is scanned, a position goes on only if the first and the last
word of the window there are those of a test window; then its whole text is compared. A benchmark over
the size limit is joined by a shuffle instead, with the same result.

Everything here is a DataFrame or SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import ascii_lower

#: Anything but digits, a-z and characters beyond ASCII divides words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word with what follows it up to the next one, in a text of any case.
WORD_AND_GAP = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)"
#: More windows than this are joined by a shuffle.
SET_LIMIT = 50_000


def word_list(text: Column) -> Column:
    """The words of a text in lower case; none for null."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int, item: str, text: str) -> DataFrame:
    """One row per distinct window: ``gram``, its ``size`` in words, ``ends`` (hash of its first and
    last word) and the ``items`` that hold it."""
    found = benchmark.select(F.col(item).cast("string").alias("item"), word_list(F.col(text)).alias("words"))
    found = found.where("size(words) > 0").selectExpr(
        "item", "words", f"least(size(words), {window}) AS size",
        f"explode(sequence(1, greatest(1, size(words) - {window - 1}))) AS at")
    return found.groupBy(F.expr("array_join(slice(words, at, size), ' ')").alias("gram"), "size",
                         F.expr("xxhash64(words[at - 1], words[at + size - 2])").alias("ends")
                         ).agg(F.collect_set("item").alias("items"))


def measure_contamination(df: DataFrame, benchmark: DataFrame, window: int = 13, item: str = "item_id",
                          text: str = "text", min_percent: int = 5, carry: list[str] | None = None,
                          set_limit: int = SET_LIMIT) -> DataFrame:
    """The rows of ``df``, with the columns in ``carry`` (default: all), ``n_words``, ``n_hit`` (words in
    any test window), ``hits`` (``at``, from 1, and ``size`` of the windows found), ``items`` (the sorted
    ids of items with a window here, as text) and ``contaminated``: at least ``min_percent`` of the
    words are hit.

    Null and empty texts have no words and no hits; equal rows all stay. Items without words match
    nothing, and null item ids are left out of ``items``. Columns named like a result are replaced."""
    results = ["n_words", "n_hit", "hits", "items", "contaminated"]
    carry = [c for c in (df.columns if carry is None else carry) if c.lower() not in results]
    windows = benchmark_windows(benchmark, window, item, text if text in benchmark.columns else "text")
    ends = windows.select("size", "ends").distinct().limit(set_limit + 1).collect()
    small = len(ends) <= set_limit and windows.count() <= set_limit
    sizes = sorted({r["size"] for r in ends}) if small else list(range(1, window + 1))

    def places(size: int) -> str:
        among = f"sequence(1, size(words) - {size - 1})"
        if small:
            known = ", ".join(f"{r.ends}L" for r in ends if r["size"] == size)
            among = f"filter({among}, i -> xxhash64(words[i - 1], words[i + {size - 2}]) IN ({known}))"
        return (f"if(size(words) < {size}, array(), transform({among}, i -> struct(i AS at, {size} AS size, "
                f"array_join(slice(words, i, {size}), ' ') AS gram)))")

    rows = df.select(F.struct(*[F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)],
                              F.lit(0).alias("filler")).alias("carried"),
                     word_list(F.col(text)).alias("words"))
    found = (f"concat({', '.join(map(places, sizes))})" if sizes else
             "CAST(array() AS array<struct<at: int, size: int, gram: string>>)")
    rows = (rows.select("carried", F.size("words").cast("long").alias("n_words"), F.expr(found).alias("found"))
            .withColumn("row", F.monotonically_increasing_id()))
    rows = rows.select("row", "carried", "n_words", F.expr("inline_outer(found)"))
    known = windows.select("gram", "items", F.lit(True).alias("is_hit"))
    hit = F.when(F.col("is_hit"), F.struct("at", "size"))
    covered = """aggregate(hits, struct(0L AS n, 1 AS upto), (s, h) -> struct(
        s.n + greatest(0, h.at + h.size - greatest(h.at, s.upto)) AS n, greatest(s.upto, h.at + h.size) AS upto), s -> s.n)"""
    return (rows.join(F.broadcast(known) if small else known, "gram", "left").groupBy("row")
            .agg(F.first("carried").alias("carried"), F.first("n_words").alias("n_words"),
                 F.array_sort(F.collect_set(hit)).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .withColumn("n_hit", F.expr(covered))
            .withColumn("contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"))
            .select(*[F.col("carried")[f"carried_{k}"].alias(c) for k, c in enumerate(carry)], *results))


def without_contaminated(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """``df`` without the contaminated documents. Only their keys are joined, not their texts."""
    version = F.xxhash64(F.col(text))
    bad = (measure_contamination(df.select(F.col(key).alias("bad_key"), version.alias("bad_version"),
                                           F.col(text).alias("text")),
                                 benchmark, carry=["bad_key", "bad_version"], **options)
           .where("contaminated").select("bad_key", "bad_version"))
    return df.join(bad, F.col(key).eqNullSafe(F.col("bad_key")) & (version == F.col("bad_version")), "left_anti")


def without_spans(df: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``df`` with the test passages cut out of its texts: each hit word and what follows it up to the
    next word. Texts without a hit stay as they are."""
    measured = measure_contamination(df, benchmark, text=text, **options)
    pieces = F.regexp_extract_all(F.col(text), F.lit(WORD_AND_GAP))
    kept = F.filter(pieces, lambda _, i: ~F.exists("hits", lambda h: (h.at <= i + 1) & (i + 1 < h.at + h["size"])))
    start = F.regexp_extract(text, r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    return (measured.withColumn(text, F.when(F.col("n_hit") > 0, F.concat(start, F.array_join(kept, "")))
                                .otherwise(F.col(text))).select(*df.columns))
