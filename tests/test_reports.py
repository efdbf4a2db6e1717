"""Session reports: calendar dates versus the literal day-of-month and month-number variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trailmark.operators import reports
from trailmark.operators.sessions import sessionize

UTC = dt.timezone.utc
SCHEMA = "user_id string, click_ts timestamp, click_id long"


def at(*args):
    return dt.datetime(*args, tzinfo=UTC)


def sessions(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return sessionize(df, "user_id", "click_ts", ["click_id"], start_col="session_start")


def test_midnight_session_counts_on_start_date(spark):
    s = sessions(spark, [("u", at(2024, 1, 31, 23, 50), 1), ("u", at(2024, 2, 1, 0, 10), 2)])
    per_day = {r.session_date: r.sessions for r in reports.sessions_per_day(s).collect()}
    assert per_day == {dt.date(2024, 1, 31): 1}
    by_date = {r.activity_date: r.active_minutes for r in reports.time_per_user_day(s).collect()}
    assert by_date == {dt.date(2024, 1, 31): 0, dt.date(2024, 2, 1): 20}
    summary = reports.session_summary(s).collect()
    assert [(r.clicks, r.active_minutes) for r in summary] == [(2, 20)]


def test_day_of_month_and_month_number_merge(spark):
    rows = [("u", at(2024, 1, 5, 10, 0), 1), ("u", at(2024, 1, 5, 10, 20), 2),
            ("u", at(2024, 2, 5, 10, 0), 3), ("u", at(2024, 2, 5, 10, 10), 4),
            ("u", at(1970, 1, 1, 0, 0), 5), ("u", at(1970, 1, 1, 0, 7), 6)]
    s = sessions(spark, rows)
    by_date = sorted((r.activity_date, r.active_minutes)
                     for r in reports.time_per_user_day(s).collect())
    assert by_date == [(dt.date(1970, 1, 1), 7), (dt.date(2024, 1, 5), 20),
                       (dt.date(2024, 2, 5), 10)]
    by_dom = sorted((r.day_of_month, r.active_minutes)
                    for r in reports.time_per_user_day_of_month(s).collect())
    assert by_dom == [(1, 7), (5, 30)]
    by_month = sorted((r.year, r.month, r.active_minutes)
                      for r in reports.time_per_user_month(s).collect())
    assert by_month == [(1970, 1, 7), (2024, 1, 20), (2024, 2, 10)]
    by_number = sorted((r.month, r.active_minutes)
                       for r in reports.time_per_user_month_number(s).collect())
    assert by_number == [(1, 27), (2, 10)]
    per_session_day = sorted((r.day_of_month, r.clicks)
                             for r in reports.clicks_per_session_day(s).collect())
    assert per_session_day == [(1, 2), (5, 2), (5, 2)]
    per_user = reports.sessions_per_user(s).collect()
    assert [(r.sessions, r.clicks, r.active_minutes) for r in per_user] == [(3, 6, 37)]


def test_bands(spark):
    summary = spark.createDataFrame([(1, 0), (3, 4), (7, 61), (250, 500)],
                                    "clicks long, active_minutes long")
    got = sorted((r.click_band, r.minutes_band, r.sessions) for r in
                 reports.session_length_distribution(summary, [1, 2, 5, 100], [0, 1, 60])
                 .collect())
    assert got == [(1, 0, 1), (2, 1, 1), (5, 60, 1), (100, 60, 1)]


def test_reports_on_wall_clock_times(spark):
    """timestamp_ntz times (a UTC wall clock) give the same reports as the UTC instants."""
    from conftest import data_dir
    ev = spark.read.parquet(f"{data_dir('sf0.01')}/events.parquet").select("event_id", "user_id", "ts")
    as_instant = ev.withColumn("ts", F.to_utc_timestamp(F.col("ts").cast("timestamp"),
                                                        F.current_timezone()))
    outs = []
    for frame in (ev, as_instant):
        s = sessionize(frame, "user_id", "ts", ["event_id"], start_col="session_start")
        outs.append((
            sorted(tuple(r) for r in reports.time_per_user_day(s, ts="ts").collect()),
            sorted(tuple(r) for r in reports.sessions_per_day(s, ts="ts").collect()),
            sorted(tuple(r) for r in reports.time_per_user_month(s, ts="ts").collect())))
    assert outs[0] == outs[1]
    assert len(outs[0][0]) > 0


def test_results_do_not_depend_on_session_time_zone(spark):
    from trailmark.functions.time import parse_log_time
    # Made-up clicks around midnight UTC, where a non-UTC zone would move the date.
    rows = [("u", at(2024, 3, 1, 23, 50), 1), ("u", at(2024, 3, 2, 0, 5), 2),
            ("v", at(2024, 3, 2, 3, 0), 3)]
    texts = spark.createDataFrame([("2024-03-01T23:59:59Z",), ("2024-03-02T00:00:00Z",)], "t string")
    snaps = []
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            s = sessions(spark, rows)
            snaps.append((
                sorted(tuple(r) for r in reports.time_per_user_day(s).collect()),
                sorted(tuple(r) for r in reports.sessions_per_day(s).collect()),
                sorted(r.x for r in texts.select(F.unix_seconds(parse_log_time("t")).alias("x"))
                       .collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert snaps[0] == snaps[1] == snaps[2]
    assert snaps[0][1] == [(dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 2), 1)]
