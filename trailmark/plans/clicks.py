"""Jobs over the typed click feed (``click_history``) that need no sessions.

``click_history`` holds ``click_id, user_id, click_ts, page, ingest_ts``. Rows sharing a
``click_id`` are redelivered copies. ``user_id`` is compared as raw text: case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.context import fresh_path, fresh_table, read_table
from trailmark.functions.time import epoch_seconds, utc_date
from trailmark.operators import dedup, history, reports
from trailmark.sources import tables

CLICK_COLUMNS = ["click_id", "user_id", "click_ts", "page", "ingest_ts"]
CRAWLER_USER = "u42"


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click feed table."""
    return read_table(spark, data_dir, "click_history")


# --- distinct users and counts --------------------------------------------------------------

DISTINCT_USERS_SQL = """
SELECT DISTINCT user_id FROM click_history WHERE user_id IS NOT NULL
"""


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-null users of the click feed."""
    return reports.distinct_users(clicks(spark, data_dir))


CLICKS_PER_USER_SQL = """
SELECT user_id, count(*)::BIGINT AS clicks
FROM click_history WHERE user_id IS NOT NULL GROUP BY user_id
"""


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null user, copies and rows without a time included."""
    return reports.clicks_per_user(clicks(spark, data_dir))


USER_CLICKS_SQL = """
SELECT click_id, user_id, click_ts, page, ingest_ts FROM click_history WHERE user_id = 'u42'
"""


def user_clicks(spark: SparkSession, data_dir: str, user: str = CRAWLER_USER) -> DataFrame:
    """One user's clicks (exact text match); the filter reaches the Parquet scan."""
    return clicks(spark, data_dir).where(F.col("user_id") == F.lit(user)).select(*CLICK_COLUMNS)


# --- duplicates -----------------------------------------------------------------------------

DISTINCT_CLICKS_SQL = """
SELECT click_id, user_id, click_ts, page, ingest_ts FROM click_history
QUALIFY row_number() OVER (PARTITION BY click_id) = 1
"""


def distinct_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per click id: redelivered copies removed."""
    return dedup.drop_repeats(clicks(spark, data_dir).select(*CLICK_COLUMNS), "click_id")


FIRST_CLICK_PER_USER_TIME_SQL = """
SELECT click_id, user_id, click_ts, page, ingest_ts FROM click_history
QUALIFY row_number() OVER (PARTITION BY user_id, click_ts ORDER BY click_id) = 1
"""


def first_click_per_user_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One click per (user, time), the least click id; nulls group like values."""
    return dedup.first_per_key(clicks(spark, data_dir).select(*CLICK_COLUMNS),
                               ["user_id", "click_ts"], ["click_id"])


# --- gaps, ranks, n-th click ----------------------------------------------------------------

CLICK_GAPS_MINUTES_SQL = """
WITH c AS (
  SELECT click_id, user_id, click_ts,
         lag(click_ts) OVER (PARTITION BY user_id ORDER BY click_ts, click_id) AS prev_click_ts
  FROM click_history WHERE user_id IS NOT NULL AND click_ts IS NOT NULL)
SELECT click_id, user_id, click_ts, prev_click_ts,
       CAST((epoch_us(click_ts) // 1000000 - epoch_us(prev_click_ts) // 1000000) // 60 AS INTEGER)
         AS gap_minutes
FROM c
"""


def click_gaps_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the user's previous click time and the gap in whole minutes."""
    df = clicks(spark, data_dir)
    out = history.with_previous_click(df.select("click_id", "user_id", "click_ts"),
                                      "user_id", "click_ts", ["click_id"])
    gap = F.floor((epoch_seconds("click_ts") - epoch_seconds("prev_click_ts")) / 60).cast("int")
    return out.select("click_id", "user_id", "click_ts", "prev_click_ts",
                      gap.alias("gap_minutes"))


CLICK_GAPS_FRACTIONAL_SQL = """
WITH c AS (
  SELECT click_id, user_id, click_ts,
         lag(click_ts) OVER (PARTITION BY user_id ORDER BY click_ts, click_id) AS prev_click_ts
  FROM click_history WHERE user_id IS NOT NULL AND click_ts IS NOT NULL)
SELECT click_id, user_id, click_ts,
       (epoch_us(click_ts) // 1000000 - epoch_us(prev_click_ts) // 1000000) / 60.0 AS gap_minutes
FROM c
"""


def click_gaps_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's gap to the user's previous click in fractional minutes (logged-in time)."""
    df = clicks(spark, data_dir)
    out = history.with_previous_click(df.select("click_id", "user_id", "click_ts"),
                                      "user_id", "click_ts", ["click_id"])
    gap = ((epoch_seconds("click_ts") - epoch_seconds("prev_click_ts")) / F.lit(60.0))
    return out.select("click_id", "user_id", "click_ts", gap.cast("double").alias("gap_minutes"))


CLICK_RANK_SQL = """
SELECT click_id, user_id, click_ts, epoch_us(click_ts) // 1000000 AS epoch_seconds,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY click_ts) AS INTEGER) AS click_rank
FROM click_history WHERE user_id IS NOT NULL AND click_ts IS NOT NULL
"""


def click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's rank in its user's history by time (ties share a rank) and epoch seconds."""
    df = clicks(spark, data_dir).select("click_id", "user_id", "click_ts")
    out = history.with_click_rank(df, "user_id", "click_ts")
    return out.select("click_id", "user_id", "click_ts",
                      epoch_seconds("click_ts").alias("epoch_seconds"), "click_rank")


NTH_CLICK_SQL = """
SELECT click_id, user_id, click_ts, page, ingest_ts FROM click_history
WHERE user_id IS NOT NULL AND click_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY click_ts, click_id) = 5
"""


def nth_click(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each user's n-th click in (time, click id) order, for all users at once."""
    return history.nth_click(clicks(spark, data_dir).select(*CLICK_COLUMNS),
                             "user_id", "click_ts", ["click_id"], n)


# --- external columnar table ----------------------------------------------------------------

ALL_CLICKS_SQL = """
SELECT click_id, user_id, click_ts, page, ingest_ts FROM click_history
"""


def external_orc_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clicks as ORC files, expose them as an external table and read it by name."""
    path = fresh_path(spark, "clicks-orc")
    tables.write_orc(clicks(spark, data_dir).select(*CLICK_COLUMNS), path)
    return tables.register_external_table(spark, fresh_table("click_files"), path, "orc") \
        .select(*CLICK_COLUMNS)


# --- late arrivals --------------------------------------------------------------------------

LATE_CLICKS_SQL = """
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS arrival_date,
       count(*)::BIGINT AS clicks,
       sum(CASE WHEN epoch_us(ingest_ts) - epoch_us(click_ts) > 3600000000 THEN 1 ELSE 0 END)::BIGINT
         AS late_clicks,
       min(CAST(timezone('UTC', click_ts) AS DATE)) AS oldest_click_date
FROM click_history GROUP BY 1
"""

LATE_AFTER_SECONDS = 3600


def late_clicks(spark: SparkSession, data_dir: str,
                late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC arrival date: rows delivered, rows whose click happened more than an hour before
    it was stored, and the oldest click date among them, which is how far back a daily
    sessionization has to be recomputed after that day's arrivals."""
    df = clicks(spark, data_dir)
    delay = F.unix_micros("ingest_ts") - F.unix_micros("click_ts")
    return (df.groupBy(utc_date("ingest_ts").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.sum(F.when(delay > late_after_seconds * 1_000_000, 1).otherwise(0))
                 .cast("long").alias("late_clicks"),
                 F.min(utc_date("click_ts")).alias("oldest_click_date")))
