"""Channels behind checkouts and products viewed together: rows worked out by hand, and reference SQL."""

from __future__ import annotations

import collections
import glob

import duckdb
import pytest

from conftest import data_dir
from test_visits import DAY, rows_of, save_feed
from trailmark.plans import journeys


def test_checkouts_are_credited_to_first_and_last_channel(spark, tmp_path):
    day = 24 * 60
    rows = [(1, "a", 0, "/"), (2, "a", 5, "/"), (3, "a", 9, "/"), (4, "a", 10, "/checkout?x=1"),  # ads, mail, direct
            (5, "b", 0, "/"), (6, "b", 1, "/checkout"),  # direct only
            (7, "c", 0, "/checkout"), (8, "c", 1, "/"),  # its only channel comes too late
            (9, "d", -day, "/"), (10, "d", 3, "/checkout"), (11, "d", 4, "/Checkout")]  # the day before
    folder = save_feed(spark, tmp_path, rows + rows[3:4])
    tags = [(1, " Ads"), (2, "mail"), (3, "direct"), (5, "Direct "), (8, "ads"), (9, "mail"), (10, " ")]
    spark.createDataFrame(tags, "click_id long, channel string").write.parquet(f"{folder}/click_tags.parquet")
    assert rows_of(journeys.checkout_attribution(spark, folder)) == {
        (DAY, "ads", "mail", 1): 1, (DAY, "direct", "direct", 1): 1, (DAY, None, None, 1): 1, (DAY, "mail", "mail", 1): 1}


def test_products_are_paired_once_per_user_and_day(spark, tmp_path):
    a, b, c = "/product/a", "/product/b?from=mail", "/product/c"
    rows = [(1, "u", 0, a), (2, "u", 1, b), (3, "u", 2, a), (4, "v", 0, b), (5, "v", 1, a), (6, "v", 2, c),
            (7, "w", 0, c), (8, "w", 24 * 60, a), (9, None, 0, c), (10, "u", 3, "/Product/c"), (11, "u", 4, None)]
    rows += [(100 + 100 * h + k, "bot", 60 * h + k, (a, c)[k % 2]) for h in range(6) for k in range(20)]
    got = journeys.products_viewed_together(spark, save_feed(spark, tmp_path, rows))
    a, b = "/product/a", "/product/b"
    assert rows_of(got) == {(a, 1, b, 2): 1, (a, 2, c, 1): 1, (b, 1, a, 2): 1, (b, 2, c, 1): 1, (c, 1, a, 1): 1, (c, 2, b, 1): 1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (journeys.checkout_attribution, journeys.CHECKOUT_ATTRIBUTION_SQL),
    (journeys.products_viewed_together, journeys.PRODUCTS_VIEWED_TOGETHER_SQL)])
def test_jobs_equal_reference_sql(spark, scale, job, sql):
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir(scale)}/click_*.parquet"):
        name = path.rsplit("/", 1)[1].removesuffix(".parquet")
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    assert rows_of(job(spark, data_dir(scale))) == collections.Counter(db.execute(sql).fetchall())
