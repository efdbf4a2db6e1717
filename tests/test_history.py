"""Previous click, rank and n-th click: small hand cases and the click feed against pandas."""

from __future__ import annotations

import collections
import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from trailmark.operators.history import nth_click, with_click_rank, with_previous_click

SCHEMA = "user_id string, click_ts timestamp, click_id long"
T0 = dt.datetime(2024, 3, 1, 23, 59, 0, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_ties_share_rank_and_cross_chunks(spark):
    rows = [("a", at(0), 1), ("a", at(0), 2), ("a", at(3), 3), ("b", at(1), 4),
            ("a", at(3), 5), ("a", at(2000), 6), (None, at(0), 7), ("a", None, 8)]
    df = spark.createDataFrame(rows, SCHEMA)
    ranks = {r.click_id: r.click_rank for r in with_click_rank(df, "user_id", "click_ts").collect()}
    assert ranks == {1: 1, 2: 1, 3: 3, 5: 3, 6: 5, 4: 1}
    prev = {r.click_id: r.prev_click_ts
            for r in with_previous_click(df, "user_id", "click_ts", ["click_id"]).collect()}
    assert prev[1] is None and prev[4] is None
    assert prev[2].replace(tzinfo=None) == at(0).replace(tzinfo=None)
    assert prev[6].replace(tzinfo=None) == at(3).replace(tzinfo=None)
    third = {r.click_id for r in nth_click(df, "user_id", "click_ts", ["click_id"], 3).collect()}
    assert third == {3}


@pytest.mark.parametrize("chunk", [86_400, 600])
def test_click_feed_against_pandas(spark, chunk):
    df = spark.read.parquet(f"{data_dir('odd')}/click_history.parquet").select(
        "click_id", "user_id", "click_ts")
    pdf = df.withColumn("us", F.unix_micros("click_ts")).toPandas()
    pdf = pdf[pdf.user_id.notna() & pdf.us.notna()].sort_values(["user_id", "us", "click_id"])
    pdf["prev"] = pdf.groupby("user_id")["us"].shift(1)
    pdf["rank"] = pdf.groupby("user_id")["us"].rank(method="min").astype(int)
    pdf["pos"] = pdf.groupby("user_id").cumcount() + 1

    got_prev = (with_previous_click(df, "user_id", "click_ts", ["click_id"], chunk_seconds=chunk)
                .select("click_id", "user_id", F.unix_micros("prev_click_ts").alias("p"))
                .toPandas())
    exp_prev = sorted(zip(pdf.click_id, pdf.user_id,
                          [None if pd.isna(x) else int(x) for x in pdf.prev]), key=str)
    assert sorted(zip(got_prev.click_id, got_prev.user_id,
                      [None if pd.isna(x) else int(x) for x in got_prev.p]), key=str) == exp_prev

    got_rank = with_click_rank(df, "user_id", "click_ts", chunk_seconds=chunk).toPandas()
    assert sorted(zip(got_rank.click_id, got_rank.user_id, got_rank.click_rank)) == \
        sorted(zip(pdf.click_id, pdf.user_id, pdf["rank"]))

    got_nth = nth_click(df, "user_id", "click_ts", ["click_id"], 5, chunk_seconds=chunk).toPandas()
    exp_nth = pdf[pdf.pos == 5]
    assert sorted(zip(got_nth.click_id, got_nth.user_id)) == \
        sorted(zip(exp_nth.click_id, exp_nth.user_id))


def test_previous_click_carries_columns_across_chunks(spark):
    rows = [("s", at(0), 1, "/a"), ("s", at(1), 2, None), ("s", at(3000), 3, "/c"),
            ("s", at(3001), 4, "/d"), ("t", at(5), 5, "/x")]
    df = spark.createDataFrame(rows, "sid string, click_ts timestamp, click_id long, page string")
    out = {r.click_id: (r.prev_page, r.prev_click_ts is None) for r in
           with_previous_click(df, "sid", "click_ts", ["click_id"], carry=["page"],
                               chunk_seconds=600).collect()}
    # Click 3 is in a later chunk than click 2, whose page is null.
    assert out == {1: (None, True), 2: ("/a", False), 3: (None, False), 4: ("/c", False),
                   5: (None, True)}


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(clicks=st.lists(st.tuples(st.sampled_from(["a", "b", "B"]),
                                 st.integers(min_value=0, max_value=2 * 86_400),
                                 st.integers(min_value=0, max_value=3),
                                 st.sampled_from(["/p", "/q", None])),
                       min_size=1, max_size=40),
       chunk=st.sampled_from([86_400, 3_600, 120]))
def test_previous_and_rank_match_brute_force(spark, clicks, chunk):
    """Previous click (time and carried page) and rank equal a plain sort, for any chunking.

    Rows equal in (user, time, id) may come in either order, so a click's predecessor is any of
    the rows its tie group could follow.
    """
    rows = [(u, at(0) + dt.timedelta(seconds=s), cid, page) for u, s, cid, page in clicks]
    df = spark.createDataFrame(rows, "user_id string, click_ts timestamp, click_id long, page string")
    secs = [(u, s, cid, page) for u, s, cid, page in clicks]
    ordered = sorted(secs, key=lambda r: (r[0], r[1], r[2]))
    allowed = collections.defaultdict(set)
    for i, r in enumerate(ordered):
        before = ordered[i - 1] if i and ordered[i - 1][0] == r[0] else None
        allowed[r[:3]].add((before[1], before[3]) if before else (None, None))
        if before and before[:3] == r[:3]:
            allowed[r[:3]] |= allowed[before[:3]]
    for key in list(allowed):
        tie = [x for x in ordered if x[:3] == key]
        if len(tie) > 1:
            allowed[key].add((key[1], None))
            allowed[key] |= {(key[1], x[3]) for x in tie}

    def sec(t):
        return None if t is None else int((t.replace(tzinfo=UTC) - at(0)).total_seconds())

    out = with_previous_click(df, "user_id", "click_ts", ["click_id"], carry=["page"],
                              chunk_seconds=chunk).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (sec(r.prev_click_ts), r.prev_page) in allowed[(r.user_id, sec(r.click_ts),
                                                               r.click_id)]
    ranks = with_click_rank(df, "user_id", "click_ts", chunk_seconds=chunk).collect()
    for r in ranks:
        s0 = sec(r.click_ts)
        assert r.click_rank == 1 + sum(1 for x in secs if x[0] == r.user_id and x[1] < s0)


def test_history_plans_have_no_join(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/click_history.parquet")
    for out in (with_previous_click(df, "user_id", "click_ts", ["click_id"]),
                with_click_rank(df, "user_id", "click_ts")):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan
        assert "Union" in plan
