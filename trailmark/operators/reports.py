"""Reports over sessionized clicks.

All reports are plain grouped aggregates, which Spark pre-aggregates on the map side, so a hot
user or a hot day is combined before the shuffle. Sessions are counted from their opening clicks
(one per session) instead of grouping by session id first, which saves a shuffle.

Dates are UTC calendar dates. The "literal" variants reproduce reports that group by day of month
or by month number, merging different months or years; the calendar variants do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.time import utc_date, utc_day_of_month, utc_month, utc_year


def _type(df: DataFrame, col: str):
    return df.schema[col].dataType


def sessions_per_day(sessions: DataFrame, ts: str = "click_ts",
                     start_col: str = "session_start") -> DataFrame:
    """Sessions counted on the UTC date of their first click."""
    return (sessions.where(F.col(start_col))
            .groupBy(utc_date(ts, _type(sessions, ts)).alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def sessions_per_day_from_table(table: DataFrame, ts: str = "click_ts",
                                session_col: str = "session_id") -> DataFrame:
    """The same report from a stored session table that has no start flag: each session's
    earliest click time decides its date."""
    starts = table.groupBy(session_col).agg(F.min(ts).alias("_start"))
    return starts.groupBy(utc_date("_start", _type(table, ts)).alias("session_date")) \
        .agg(F.count(F.lit(1)).alias("sessions"))


def time_per_user_day(sessions: DataFrame, user: str = "user_id", ts: str = "click_ts",
                      active_col: str = "active_minutes") -> DataFrame:
    """Active time per user and UTC date; a gap counts on the later click's date."""
    return (sessions.groupBy(user, utc_date(ts, _type(sessions, ts)).alias("activity_date"))
            .agg(F.sum(active_col).cast("long").alias(active_col)))


def time_per_user_month(sessions: DataFrame, user: str = "user_id", ts: str = "click_ts",
                        active_col: str = "active_minutes") -> DataFrame:
    """Active time per user and calendar month (year and month)."""
    return (sessions.groupBy(user, utc_year(ts, _type(sessions, ts)).alias("year"),
                              utc_month(ts, _type(sessions, ts)).alias("month"))
            .agg(F.sum(active_col).cast("long").alias(active_col)))


def time_per_user_day_of_month(sessions: DataFrame, user: str = "user_id",
                               ts: str = "click_ts",
                               active_col: str = "active_minutes") -> DataFrame:
    """Literal daily report: active time per user and day of month (1-31), months merged."""
    return (sessions.groupBy(user,
                             utc_day_of_month(ts, _type(sessions, ts)).alias("day_of_month"))
            .agg(F.sum(active_col).cast("long").alias(active_col)))


def time_per_user_month_number(sessions: DataFrame, user: str = "user_id",
                               ts: str = "click_ts",
                               active_col: str = "active_minutes") -> DataFrame:
    """Literal monthly report: active time per user and month number (1-12), years merged."""
    return (sessions.groupBy(user, utc_month(ts, _type(sessions, ts)).alias("month"))
            .agg(F.sum(active_col).cast("long").alias(active_col)))


def clicks_per_session_day(sessions: DataFrame, ts: str = "click_ts",
                           session_col: str = "session_id") -> DataFrame:
    """Literal sessions-in-a-day report: clicks per (session, day of month), session id dropped."""
    return (sessions.groupBy(session_col,
                             utc_day_of_month(ts, _type(sessions, ts)).alias("day_of_month"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("day_of_month", "clicks"))


def session_summary(sessions: DataFrame, user: str = "user_id", ts: str = "click_ts",
                    session_col: str = "session_id",
                    active_col: str = "active_minutes") -> DataFrame:
    """One row per session: its user, first and last click time, clicks and active time."""
    return (sessions.groupBy(session_col, user)
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.count(F.lit(1)).alias("clicks"),
                 F.sum(active_col).cast("long").alias(active_col)))


def sessions_per_user(sessions: DataFrame, user: str = "user_id",
                      start_col: str = "session_start",
                      active_col: str = "active_minutes") -> DataFrame:
    """Per user: sessions (counted by their opening clicks), clicks and active time."""
    return (sessions.groupBy(user)
            .agg(F.sum(F.col(start_col).cast("long")).alias("sessions"),
                 F.count(F.lit(1)).alias("clicks"),
                 F.sum(active_col).cast("long").alias(active_col)))


def clicks_per_user(clicks: DataFrame, user: str = "user_id") -> DataFrame:
    """Rows per non-null user."""
    return clicks.where(F.col(user).isNotNull()).groupBy(user).agg(
        F.count(F.lit(1)).alias("clicks"))


def distinct_users(clicks: DataFrame, user: str = "user_id") -> DataFrame:
    """The distinct non-null users."""
    return clicks.select(user).where(F.col(user).isNotNull()).distinct()


def band(value, edges: list[int]):
    """The largest edge not above ``value`` (edges ascending); null below the first edge."""
    expr = F.lit(None).cast("long")
    for e in edges:
        expr = F.when(value >= e, F.lit(e).cast("long")).otherwise(expr)
    return expr


def bounce_rate_per_day(summary: DataFrame) -> DataFrame:
    """Per UTC date of session start: sessions, single-click sessions and their share."""
    return (summary.groupBy(utc_date("session_start", _type(summary, "session_start"))
                            .alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum((F.col("clicks") == 1).cast("long")).alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("sessions")))


def session_length_distribution(summary: DataFrame, click_edges: list[int],
                                minute_edges: list[int],
                                active_col: str = "active_minutes") -> DataFrame:
    """Sessions counted by band of clicks and band of active time."""
    return (summary.groupBy(band(F.col("clicks"), click_edges).alias("click_band"),
                            band(F.col(active_col), minute_edges).alias("minutes_band"))
            .agg(F.count(F.lit(1)).alias("sessions")))
