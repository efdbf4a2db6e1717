"""Session jobs over the typed click feed: sessionize, store, report, and keep stored sessions
current as new clicks arrive.

Clicks with a null user or time are dropped; repeated rows are separate clicks unless a job says
otherwise. Per user, clicks are ordered by ``click_ts`` then ``click_id``. See
``trailmark.operators.sessions`` for the rule and the plan that computes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.context import checkpoint_root, fresh_path, fresh_table, read_table
from trailmark.functions.time import utc_date
from trailmark.operators import history, reports
from trailmark.operators.sessions import SessionRule, sessionize
from trailmark.sources import tables
from trailmark.sources.session_table import SessionTable

CLICK_COLUMNS = ["click_id", "user_id", "click_ts", "page", "ingest_ts"]
SESSION_COLUMNS = ["click_id", "user_id", "click_ts", "session_id", "active_minutes"]
CRAWLER_USER = "u42"


def sessions_of(df: DataFrame, rule: SessionRule = SessionRule(), active_col="active_minutes",
                start_col: str | None = None) -> DataFrame:
    """Sessionize the click feed (user ``user_id``, time ``click_ts``, tie-break ``click_id``)."""
    return sessionize(df, "user_id", "click_ts", ["click_id"], rule,
                      active_col=active_col, start_col=start_col)


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click feed, with its five columns."""
    return read_table(spark, data_dir, "click_history").select(*CLICK_COLUMNS)


# Reference SQL: the session rule as a recursive walk over each user's numbered clicks. The
# placeholders {gap}, {cap} and {unit} are the thresholds and the unit in seconds.
SESSIONS_CTE_SQL = """
WITH RECURSIVE c AS (
  SELECT click_id, user_id, click_ts, page, ingest_ts, epoch_us(click_ts) // 1000000 AS sec,
         row_number() OVER (PARTITION BY user_id ORDER BY click_ts, click_id) AS rn
  FROM click_history WHERE user_id IS NOT NULL AND click_ts IS NOT NULL),
w AS (
  SELECT user_id, rn, sec, 1::BIGINT AS idx, 0::BIGINT AS total, 0::BIGINT AS active,
         TRUE AS opens
  FROM c WHERE rn = 1
  UNION ALL
  SELECT c.user_id, c.rn, c.sec,
         CASE WHEN g.gap <= {gap} AND w.total + g.gap <= {cap} THEN w.idx ELSE w.idx + 1 END,
         CASE WHEN g.gap <= {gap} AND w.total + g.gap <= {cap} THEN w.total + g.gap ELSE 0 END,
         CASE WHEN g.gap <= {gap} AND w.total + g.gap <= {cap} THEN g.gap ELSE 0 END,
         NOT (g.gap <= {gap} AND w.total + g.gap <= {cap})
  FROM w JOIN c ON c.user_id = w.user_id AND c.rn = w.rn + 1,
       LATERAL (SELECT (c.sec - w.sec) // {unit} AS gap) g),
sessions AS (
  SELECT c.click_id, c.user_id, c.click_ts, c.page, c.ingest_ts,
         c.user_id || '-' || CAST(w.idx AS VARCHAR) AS session_id, w.active, w.opens
  FROM c JOIN w USING (user_id, rn))
"""


def _sessions_sql(select: str, gap: int = 30, cap: int = 120, unit: int = 60) -> str:
    return SESSIONS_CTE_SQL.format(gap=gap, cap=cap, unit=unit) + select


# --- sessionized clicks ---------------------------------------------------------------------

SESSIONIZED_CLICKS_SQL = _sessions_sql(
    "SELECT click_id, user_id, click_ts, session_id FROM sessions")


def sessionized_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with its 30/120-minute session id."""
    return sessions_of(clicks(spark, data_dir), active_col=None).select(
        "click_id", "user_id", "click_ts", "session_id")


SESSION_ACTIVE_TIME_SQL = _sessions_sql(
    "SELECT click_id, user_id, click_ts, session_id, active AS active_minutes FROM sessions")


def session_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with its 30/120 session id and active minutes."""
    return sessions_of(clicks(spark, data_dir)).select(*SESSION_COLUMNS)


LONG_GAP_SESSIONS_SQL = _sessions_sql(
    "SELECT click_id, user_id, click_ts, session_id, active AS active_minutes FROM sessions",
    gap=720, cap=1440)


def long_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a 720-minute gap and a 1440-minute cap, where the cap often decides."""
    return sessions_of(clicks(spark, data_dir), SessionRule.minutes(720, 1440)) \
        .select(*SESSION_COLUMNS)


SECOND_PRECISION_SESSIONS_SQL = _sessions_sql(
    "SELECT click_id, user_id, click_ts, session_id, active AS active_seconds FROM sessions",
    gap=1800, cap=7200, unit=1)


def second_precision_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with gaps counted in whole seconds (1800-second gap, 7200-second cap)."""
    return sessions_of(clicks(spark, data_dir), SessionRule.seconds(1800, 7200),
                       active_col="active_seconds").select(
        "click_id", "user_id", "click_ts", "session_id", "active_seconds")


DISTINCT_CLICK_SESSIONS_SQL = SESSIONS_CTE_SQL.replace(
    "FROM click_history WHERE", "FROM (SELECT * FROM click_history "
    "QUALIFY row_number() OVER (PARTITION BY click_id) = 1) WHERE").format(
    gap=30, cap=120, unit=60) + \
    "SELECT click_id, user_id, click_ts, session_id, active AS active_minutes FROM sessions"


def distinct_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered copies (one row per click id), then sessionize at 30/120."""
    return sessions_of(clicks(spark, data_dir).dropDuplicates(["click_id"])) \
        .select(*SESSION_COLUMNS)


# --- session reports ------------------------------------------------------------------------

SESSION_SUMMARY_SQL = _sessions_sql("""
SELECT session_id, user_id, min(click_ts) AS session_start, max(click_ts) AS session_end,
       count(*)::BIGINT AS clicks, sum(active)::BIGINT AS active_minutes
FROM sessions GROUP BY session_id, user_id""")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 30/120 session: start, end, clicks and active minutes."""
    return reports.session_summary(sessions_of(clicks(spark, data_dir))).select(
        "session_id", "user_id", "session_start", "session_end", "clicks", "active_minutes")


SESSIONS_PER_USER_SQL = _sessions_sql("""
SELECT user_id, count(DISTINCT session_id)::BIGINT AS sessions, count(*)::BIGINT AS clicks,
       sum(active)::BIGINT AS active_minutes
FROM sessions GROUP BY user_id""")


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions, clicks and active minutes over the whole history."""
    s = sessions_of(clicks(spark, data_dir), start_col="session_start")
    return reports.sessions_per_user(s).select("user_id", "sessions", "clicks", "active_minutes")


SESSIONS_PER_DAY_SQL = _sessions_sql("""
SELECT CAST(timezone('UTC', click_ts) AS DATE) AS session_date, count(*)::BIGINT AS sessions
FROM sessions WHERE opens GROUP BY 1""")


def sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions counted on the UTC date of their first click."""
    s = sessions_of(clicks(spark, data_dir), start_col="session_start")
    return reports.sessions_per_day(s).select("session_date", "sessions")


TIME_PER_USER_DAY_SQL = _sessions_sql("""
SELECT user_id, CAST(timezone('UTC', click_ts) AS DATE) AS activity_date,
       sum(active)::BIGINT AS active_minutes
FROM sessions GROUP BY 1, 2""")


def time_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active minutes per user and UTC date."""
    return reports.time_per_user_day(sessions_of(clicks(spark, data_dir))).select(
        "user_id", "activity_date", "active_minutes")


TIME_PER_USER_DAY_OF_MONTH_SQL = _sessions_sql("""
SELECT user_id, CAST(day(timezone('UTC', click_ts)) AS INTEGER) AS day_of_month,
       sum(active)::BIGINT AS active_minutes
FROM sessions GROUP BY 1, 2""")


def time_per_user_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal daily report: active minutes per user and day of month, months merged."""
    return reports.time_per_user_day_of_month(sessions_of(clicks(spark, data_dir))).select(
        "user_id", "day_of_month", "active_minutes")


TIME_PER_USER_MONTH_SQL = _sessions_sql("""
SELECT user_id, CAST(year(timezone('UTC', click_ts)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', click_ts)) AS INTEGER) AS month,
       sum(active)::BIGINT AS active_minutes
FROM sessions GROUP BY 1, 2, 3""")


def time_per_user_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active minutes per user and calendar month."""
    return reports.time_per_user_month(sessions_of(clicks(spark, data_dir))).select(
        "user_id", "year", "month", "active_minutes")


TIME_PER_USER_MONTH_NUMBER_SQL = _sessions_sql("""
SELECT user_id, CAST(month(timezone('UTC', click_ts)) AS INTEGER) AS month,
       sum(active)::BIGINT AS active_minutes
FROM sessions GROUP BY 1, 2""")


def time_per_user_month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal monthly report: active minutes per user and month number, years merged."""
    return reports.time_per_user_month_number(sessions_of(clicks(spark, data_dir))).select(
        "user_id", "month", "active_minutes")


CLICKS_PER_SESSION_DAY_SQL = _sessions_sql("""
SELECT CAST(day(timezone('UTC', click_ts)) AS INTEGER) AS day_of_month,
       count(*)::BIGINT AS clicks
FROM sessions GROUP BY session_id, 1""")


def clicks_per_session_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal sessions-in-a-day report: clicks per session and day of month."""
    return reports.clicks_per_session_day(sessions_of(clicks(spark, data_dir), active_col=None))


# --- stored sessions ------------------------------------------------------------------------

def enrich_clicks(spark: SparkSession, click_files: str, output: str | None = None,
                  gap: int = 30, cap: int = 120) -> DataFrame:
    """Enrich every click with its session id and write the result as Parquet.

    ``click_files`` is a folder of ORC click files; it is exposed as an external table and read
    by name, without copying. The enriched clicks go to ``output`` (by default a new folder below
    the checkpoint folder), and the write fails rather than overwrite an existing folder.
    Returns the written files.
    """
    feed = tables.register_external_table(spark, fresh_table("click_files"), click_files, "orc")
    enriched = sessions_of(feed.select(*CLICK_COLUMNS), SessionRule.minutes(gap, cap),
                           active_col=None)
    out = output or fresh_path(spark, "enriched-clicks")
    tables.write_parquet(enriched.select(*CLICK_COLUMNS, "session_id"), out)
    return spark.read.parquet(out)


SESSION_TABLE_SCHEMA = ("click_id BIGINT, click_ts TIMESTAMP, session_id STRING, "
                        "active_minutes BIGINT, user_id STRING")

STORED_SESSIONS_SQL = SESSION_ACTIVE_TIME_SQL


def sessions_partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sessions in a table partitioned by user, appended in two writes; read it back.

    The two writes hold disjoint sets of users; since sessions never span users, each half is
    sessionized on its own, and together they hold every session exactly once.
    """
    table = fresh_table("user_sessions")
    tables.create_partitioned_table(spark, table, SESSION_TABLE_SCHEMA, ["user_id"])
    feed = clicks(spark, data_dir)
    first_half = F.xxhash64("user_id") >= 0
    for half in (feed.where(first_half), feed.where(~first_half)):
        s = sessions_of(half).select(*SESSION_COLUMNS)
        tables.append_partitioned(s, table, ["user_id"])
    return spark.table(table).select(*SESSION_COLUMNS)


BUCKETED_SESSIONS_SQL = _sessions_sql("""
SELECT click_id, user_id, click_ts, session_id, active AS active_minutes,
       CAST(timezone('UTC', click_ts) AS DATE) AS activity_date FROM sessions""")

SESSION_BUCKETS = 8


def sessions_bucketed_table(spark: SparkSession, data_dir: str,
                            buckets: int = SESSION_BUCKETS) -> DataFrame:
    """Store sessions partitioned by click date and bucketed and sorted by user; read it back.

    Per-user reports on this table (a group by user within a date range) read co-located
    buckets and need no shuffle.
    """
    table = fresh_table("daily_sessions")
    s = sessions_of(clicks(spark, data_dir)).select(
        *SESSION_COLUMNS, utc_date("click_ts").alias("activity_date"))
    tables.save_bucketed(s, table, "activity_date", "user_id", ["user_id", "click_ts"], buckets)
    return spark.table(table).select(*SESSION_COLUMNS, "activity_date")


def sessions_table_rebuild(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Recompute sessions from the whole history and overwrite the session table, twice; a
    rerun replaces the table instead of adding rows to it."""
    table = fresh_table("session_table")
    for _ in range(runs):
        s = sessions_of(clicks(spark, data_dir)).select(*SESSION_COLUMNS)
        tables.overwrite_table(s, table)
    return spark.table(table).select(*SESSION_COLUMNS)


USER_SESSION_LOOKUP_SQL = _sessions_sql(
    "SELECT click_id, user_id, click_ts, session_id, active AS active_minutes FROM sessions "
    "WHERE user_id = 'u42'")


def user_session_lookup(spark: SparkSession, data_dir: str, user: str = CRAWLER_USER) -> DataFrame:
    """One user's sessionized clicks, read from the session table partitioned by user so that
    only that user's partition is scanned."""
    table = fresh_table("user_sessions")
    s = sessions_of(clicks(spark, data_dir)).select(*SESSION_COLUMNS)
    tables.overwrite_table(s, table, ["user_id"])
    return spark.table(table).where(F.col("user_id") == F.lit(user)).select(*SESSION_COLUMNS)


DATE_RANGE_TIME_SQL = _sessions_sql("""
SELECT user_id, CAST(timezone('UTC', click_ts) AS DATE) AS activity_date,
       sum(active)::BIGINT AS active_minutes
FROM sessions
WHERE CAST(timezone('UTC', click_ts) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY 1, 2""")


def date_range_time_per_user(spark: SparkSession, data_dir: str, from_date: str = "2024-01-01",
                             to_date: str = "2024-01-31") -> DataFrame:
    """Active minutes per user and date within a date range.

    Sessions are computed on the whole history and stored partitioned by click date; the report
    then reads only the partitions in the range.
    """
    table = fresh_table("dated_sessions")
    s = sessions_of(clicks(spark, data_dir)).select(
        *SESSION_COLUMNS, utc_date("click_ts").alias("activity_date"))
    tables.overwrite_table(s, table, ["activity_date"])
    stored = spark.table(table).where(
        F.col("activity_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))
    return (stored.groupBy("user_id", "activity_date")
            .agg(F.sum("active_minutes").cast("long").alias("active_minutes")))


# --- further session reports ----------------------------------------------------------------

BOUNCE_RATE_PER_DAY_SQL = SESSIONS_CTE_SQL.format(gap=30, cap=120, unit=60).rstrip() + """,
s AS (
  SELECT session_id, min(click_ts) AS session_start, count(*) AS clicks
  FROM sessions GROUP BY session_id)
SELECT CAST(timezone('UTC', session_start) AS DATE) AS session_date,
       count(*)::BIGINT AS sessions, sum(CASE WHEN clicks = 1 THEN 1 ELSE 0 END)::BIGINT AS bounces,
       sum(CASE WHEN clicks = 1 THEN 1 ELSE 0 END) / count(*) AS bounce_rate
FROM s GROUP BY 1"""


def bounce_rate_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date of session start: 30/120 sessions, single-click sessions (bounces) and the
    bounce rate."""
    summary = reports.session_summary(sessions_of(clicks(spark, data_dir)))
    return reports.bounce_rate_per_day(summary).select(
        "session_date", "sessions", "bounces", "bounce_rate")


# Bands for the session-length report: clicks per session, and active minutes per session.
CLICK_BANDS = [1, 2, 5, 10, 20, 50, 100]
MINUTE_BANDS = [0, 1, 5, 15, 30, 60, 120]


def _band_sql(col: str, edges: list[int]) -> str:
    arms = " ".join(f"WHEN {col} >= {e} THEN {e}" for e in reversed(edges))
    return f"CAST(CASE {arms} END AS BIGINT)"


SESSION_LENGTH_DISTRIBUTION_SQL = SESSIONS_CTE_SQL.format(
    gap=30, cap=120, unit=60).rstrip() + f""",
s AS (
  SELECT session_id, count(*) AS clicks, sum(active) AS active_minutes
  FROM sessions GROUP BY session_id)
SELECT {_band_sql('clicks', CLICK_BANDS)} AS click_band,
       {_band_sql('active_minutes', MINUTE_BANDS)} AS minutes_band,
       count(*)::BIGINT AS sessions
FROM s GROUP BY 1, 2"""


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """30/120 sessions counted by band of clicks and band of active minutes, to tell bounces,
    ordinary visits and crawler sessions apart."""
    summary = reports.session_summary(sessions_of(clicks(spark, data_dir)))
    return reports.session_length_distribution(summary, CLICK_BANDS, MINUTE_BANDS).select(
        "click_band", "minutes_band", "sessions")


PAGE_TRANSITIONS_SQL = SESSIONS_CTE_SQL.format(gap=30, cap=120, unit=60).rstrip() + """,
t AS (
  SELECT page, lag(page) OVER (PARTITION BY session_id ORDER BY click_ts, click_id) AS from_page,
         lag(click_ts) OVER (PARTITION BY session_id ORDER BY click_ts, click_id) AS prev_ts
  FROM sessions)
SELECT from_page, page AS to_page, count(*)::BIGINT AS transitions
FROM t WHERE prev_ts IS NOT NULL GROUP BY 1, 2"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within 30/120 sessions, how often each page is followed by each next page (path analysis).

    The previous click is found per session with the day-chunked operator, so a crawler's very
    long session is never gathered into one window partition; the counts are partial aggregates.
    """
    s = sessions_of(clicks(spark, data_dir), active_col=None).select(
        "click_id", "session_id", "click_ts", "page")
    # The operator reads its input twice (chunk prefixes and rows): materialize the sessions
    # once in the shared checkpoint folder instead of sessionizing twice.
    checkpoint_root(spark)
    s = s.checkpoint(eager=True)
    prev = history.with_previous_click(s, "session_id", "click_ts", ["click_id"],
                                       carry=["page"])
    return (prev.where(F.col("prev_click_ts").isNotNull())
            .groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("transitions")))


# --- incremental sessions -------------------------------------------------------------------

def incremental_sessions(spark: SparkSession, loads: list[DataFrame]) -> DataFrame:
    """Sessionize clicks that arrive in loads into one session table, and return it read back."""
    kinds = {f.name: f.dataType.simpleString() for f in loads[0].select(*CLICK_COLUMNS).schema}
    table = SessionTable(fresh_table("daily_sessions"), columns=kinds, order_by=("click_id",))
    for number, load in enumerate(loads):
        table.load(spark, load, f"load {number}")
    return table.clicks(spark).select(*SESSION_COLUMNS)
