"""Automated users, channels and the checkout funnel: rows worked out by hand, and reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import glob

import duckdb
import pytest

from conftest import data_dir
from trailmark.context import fresh_table
from trailmark.plans import visits

DAY = dt.date(2024, 3, 1)
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
FEED = "click_id long, user_id string, click_ts timestamp, page string, ingest_ts timestamp"


def save_feed(spark, folder, rows):
    """Rows of (click id, user, minutes after midnight, page), made up for the test."""
    data = [(i, u, None if m is None else START + dt.timedelta(minutes=m), p, START) for i, u, m, p in rows]
    spark.createDataFrame(data, FEED).write.parquet(f"{folder}/click_history.parquet")
    return str(folder)


def rows_of(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_automated_users_and_reports_without_them(spark, tmp_path):
    rows = [(100 * h + k, "bot", 60 * h + k, "/") for h in range(6) for k in range(20)]
    rows += [(1000 + 100 * h + k, "reader", 60 * h + k, "/") for h in range(6) for k in range(20 - (h == 3))]
    rows += [(1300, "reader", 180, "/")] * 3 + [(5000, None, 1, "/"), (5001, "bot", None, "/")]
    names = [fresh_table(x) for x in ("users", "activity", "per_day")]
    got = visits.automated_users(spark, save_feed(spark, tmp_path, rows), *names)
    assert rows_of(got) == {("bot", 120, 6): 1}
    activity = {r.user_id: (r.automated, r.sessions) for r in spark.table(names[1]).collect()}
    assert activity["bot"] == (True, 6) and activity["reader"] == (False, 6)
    assert rows_of(spark.table(names[2])) == {(DAY, 12, 6): 1}


def test_opening_click_decides_the_channel(spark, tmp_path):
    folder = save_feed(spark, tmp_path, [(1, "a", 0, "/"), (2, "a", 10, "/"), (3, "a", 100, "/"), (4, "b", 5, "/")])
    spark.createDataFrame([(1, " Mobile", "Email "), (2, "desktop", "ads"), (3, None, "ads")],
                          "click_id long, device string, channel string").write.parquet(f"{folder}/click_tags.parquet")
    assert rows_of(visits.sessions_per_channel(spark, folder)) == {
        (DAY, "email", "mobile", 1, 2, 10): 1, (DAY, "ads", None, 1, 1, 0): 1, (DAY, None, None, 1, 1, 0): 1}


def test_funnel_needs_the_steps_in_order(spark, tmp_path):
    view, cart, checkout = "/product/7?from=mail", "/cart", "/checkout?step=1"
    paths = {
        "all": [view, "/", cart, None, checkout], "backwards": [checkout, cart, view],
        "cart first": [cart, view, checkout], "cart last": [view, checkout, cart],
        "cart around": [cart, view, checkout, cart], "other case": ["/Product/7", "/cart", "/checkout"],
    }
    rows = [(10 * u + k, user, k, page) for u, (user, pages) in enumerate(paths.items()) for k, page in enumerate(pages)]
    folder = save_feed(spark, tmp_path, rows + rows[:4])
    assert rows_of(visits.checkout_funnel(spark, folder)) == {(DAY, 6, 5, 3, 1): 1}


def test_users_who_come_back(spark, tmp_path):
    week = 7 * 24 * 60  # 1 March 2024 is a Friday
    rows = [(1, "a", 0, "/"), (2, "a", 5, "/"), (3, "a", week, "/"), (4, "b", 3 * 24 * 60 - 1, "/"), (5, "b", 3 * week, "/"),
            (6, "c", 3 * 24 * 60, "/"), (7, None, 0, "/"), (8, "d", None, "/")]
    folder = save_feed(spark, tmp_path, rows + rows[:3])
    first, second = dt.date(2024, 2, 26), dt.date(2024, 3, 4)
    assert rows_of(visits.user_retention(spark, folder)) == {
        (first, 0, 2, 2, 1.0): 1, (first, 1, 1, 2, 0.5): 1, (first, 3, 1, 2, 0.5): 1, (second, 0, 1, 1, 1.0): 1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (visits.automated_users, visits.AUTOMATED_USERS_SQL), (visits.sessions_per_channel, visits.SESSIONS_PER_CHANNEL_SQL),
    (visits.checkout_funnel, visits.CHECKOUT_FUNNEL_SQL), (visits.user_retention, visits.USER_RETENTION_SQL)])
def test_jobs_equal_reference_sql(spark, scale, job, sql):
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir(scale)}/click_*.parquet"):
        name = path.rsplit("/", 1)[1].removesuffix(".parquet")
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    assert rows_of(job(spark, data_dir(scale))) == collections.Counter(db.execute(sql).fetchall())
