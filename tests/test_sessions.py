"""Sessionization: boundary cases, the sample click log, random inputs and the real click feed,
each checked against the plain sequential model in ``model.py``."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from model import sessionize_model
from trailmark.operators.sessions import (SessionRule, resessionize, sessionize,
                                          sessionize_with_states)

SCHEMA = "user_id string, click_ts timestamp, click_id long"
T0 = dt.datetime(2024, 1, 1, 8, 0, 0, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def run(spark, rows, rule=SessionRule(), chunk_seconds=86_400):
    df = spark.createDataFrame(rows, SCHEMA)
    out = sessionize(df, "user_id", "click_ts", ["click_id"], rule, active_col="active",
                     start_col="opens", chunk_seconds=chunk_seconds)
    return sorted((r.click_id, r.session_id, r.active, r.opens) for r in out.collect())


def offsets(user, secs):
    return [(user, T0 + dt.timedelta(seconds=s), i) for i, s in enumerate(secs)]


def indexes(result):
    return [int(sid.rsplit("-", 1)[1]) for _, sid, _, _ in result]


def actives(result):
    return [a for _, _, a, _ in result]


@pytest.mark.parametrize("chunk_seconds", [86_400, 3_600, 600])
def test_boundary_cases(spark, chunk_seconds):
    m = 60
    cases = {
        "single": ([0], [1], [0]),
        "gap": ([0, 1800, 3659, 5519], [1, 1, 1, 2], [0, 30, 30, 0]),
        "cap": ([0, 30 * m, 60 * m, 90 * m, 120 * m, 121 * m], [1, 1, 1, 1, 1, 2],
                [0, 30, 30, 30, 30, 0]),
        "anchor": ([x * m for x in (0, 25, 50, 75, 100, 125, 150, 175, 200, 225, 245, 250)],
                   [1] * 5 + [2] * 6 + [3], [0, 25, 25, 25, 25, 0, 25, 25, 25, 25, 20, 0]),
        "tie": ([0, 0, 10 * m], [1, 1, 1], [0, 0, 10]),
        "sub_minute": ([59 * i for i in range(200)], [1] * 200, [0] * 200),
    }
    for name, (secs, idx, act) in cases.items():
        result = run(spark, offsets(name, secs), chunk_seconds=chunk_seconds)
        assert indexes(result) == idx, name
        assert actives(result) == act, name


def test_cap_decides_before_gap_and_sessions_cross_midnight(spark):
    # Made up for the test. The reader never pauses for over 30 minutes until the end, so only the
    # cap can end the first session: at 120 minutes exactly it still holds, one minute later not.
    reader = [0, 25, 50, 75, 100, 120, 121, 152]
    night_owl = [945, 975, 1006]  # 23:45, 00:15 and 00:46
    data = [(user, T0 + dt.timedelta(minutes=m), 100 * k + i)
            for k, (user, minutes) in enumerate([("reader", reader), ("night owl", night_owl)])
            for i, m in enumerate(minutes)]
    result = run(spark, data)
    assert [sid for _, sid, _, _ in result] == [
        *["reader-1"] * 6, "reader-2", "reader-3", "night owl-1", "night owl-1", "night owl-2"]
    assert actives(result) == [0, 25, 25, 25, 25, 20, 0, 0, 0, 30, 0]


def test_nulls_dropped_and_columns_kept(spark):
    rows = [("a", T0, 1), (None, T0, 2), ("a", None, 3), ("a", T0 + dt.timedelta(minutes=5), 4)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("extra", F.lit("x"))
    out = sessionize(df, "user_id", "click_ts", ["click_id"])
    assert out.columns == ["user_id", "click_ts", "click_id", "extra", "session_id",
                           "active_minutes"]
    assert sorted((r.click_id, r.session_id, r.active_minutes) for r in out.collect()) == [
        (1, "a-1", 0), (4, "a-1", 5)]


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], SCHEMA)
    out = sessionize(df, "user_id", "click_ts", ["click_id"])
    assert out.count() == 0
    assert "session_id" in out.columns


def test_midnight_and_days(spark):
    rows = [("m", dt.datetime(2024, 1, 31, 23, 50, tzinfo=dt.timezone.utc), 1),
            ("m", dt.datetime(2024, 2, 1, 0, 10, tzinfo=dt.timezone.utc), 2)]
    result = run(spark, rows)
    assert [sid for _, sid, _, _ in result] == ["m-1", "m-1"]
    assert actives(result) == [0, 20]


clicks_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "A", "a "]),
              st.integers(min_value=0, max_value=3 * 86_400),
              st.integers(min_value=0, max_value=5)),
    min_size=1, max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(clicks=clicks_strategy,
       rule=st.sampled_from([SessionRule.minutes(30, 120), SessionRule.minutes(5, 12),
                             SessionRule.seconds(1800, 7200), SessionRule.seconds(90, 300)]),
       chunk=st.sampled_from([86_400, 3_600, 300]))
def test_matches_sequential_model(spark, clicks, rule, chunk):
    rows = [(u, T0 + dt.timedelta(seconds=s), cid) for u, s, cid in clicks]
    got = collections.Counter((cid, sid, act) for cid, sid, act, _ in
                              run(spark, rows, rule, chunk_seconds=chunk))
    model = sessionize_model(
        [(u, int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1e6),
          cid, i) for i, (u, t, cid) in enumerate(rows)], rule.gap, rule.cap, rule.unit_seconds)
    exp = collections.Counter((rows[i][2], v[0], v[1]) for i, v in model.items())
    assert got == exp


@pytest.mark.parametrize("rule", [SessionRule.minutes(30, 120), SessionRule.minutes(720, 1440),
                                  SessionRule.seconds(1800, 7200)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_click_feed_matches_model(spark, rule, scale):
    df = spark.read.parquet(f"{data_dir(scale)}/click_history.parquet")
    rows = df.select("click_id", "user_id", F.unix_micros("click_ts").alias("us")).collect()
    out = sessionize(df, "user_id", "click_ts", ["click_id"], rule, active_col="active")
    got = collections.Counter((r.click_id, r.user_id, r.session_id, r.active)
                              for r in out.select("click_id", "user_id", "session_id",
                                                  "active").collect())
    model = sessionize_model([(r.user_id, r.us, r.click_id, i) for i, r in enumerate(rows)],
                             rule.gap, rule.cap, rule.unit_seconds)
    exp = collections.Counter((rows[i].click_id, rows[i].user_id, v[0], v[1])
                              for i, v in model.items())
    assert got == exp


def test_plan_shuffles_clicks_once(spark):
    """Three hash exchanges: the narrow summary input, the per-user chain, and the click rows
    (with the chunk states) for the window; no join, so the clicks are sorted once."""
    df = spark.read.parquet(f"{data_dir('sf0.01')}/click_history.parquet")
    out = sessionize(df, "user_id", "click_ts", ["click_id"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 2
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 3
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(click_ts)]" in out._jdf.queryExecution() \
        .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_tiny_arrow_batches_carry_state(spark):
    """Chunk summaries split across many Arrow batches must carry the chain state."""
    df = spark.read.parquet(f"{data_dir('sf0.01')}/click_history.parquet")
    rows = df.select("click_id", "user_id", F.unix_micros("click_ts").alias("us")).collect()
    rule = SessionRule.minutes(720, 1440)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = sessionize(df, "user_id", "click_ts", ["click_id"], rule, active_col="active",
                         chunk_seconds=3_600)
        got = collections.Counter((r.click_id, r.session_id, r.active) for r in
                                  out.select("click_id", "session_id", "active").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    model = sessionize_model([(r.user_id, r.us, r.click_id, i) for i, r in enumerate(rows)],
                             rule.gap, rule.cap, rule.unit_seconds)
    assert got == collections.Counter((rows[i].click_id, v[0], v[1]) for i, v in model.items())


@pytest.mark.parametrize("rule,sessions,active", [
    (SessionRule.minutes(30, 120), 9529, 7146),
    (SessionRule.seconds(1800, 7200), 9549, 406444),
    (SessionRule.minutes(720, 1440), 3771, 1762842),
])
def test_event_table_totals(spark, rule, sessions, active):
    """Bigint users and timestamp_ntz times; totals measured independently on the events table."""
    ev = spark.read.parquet(f"{data_dir('sf0.01')}/events.parquet")
    s = sessionize(ev, "user_id", "ts", ["event_id"], rule, active_col="a", start_col="st")
    r = s.agg(F.sum(F.col("st").cast("long")).alias("n"), F.sum("a").alias("a")).first()
    assert (r.n, r.a) == (sessions, active)


def test_order_table_long_gap_and_cap(spark):
    """Orders as clicks with ties, a 180-day gap and a 365-day cap (in minutes)."""
    o = spark.read.parquet(f"{data_dir('sf0.01')}/orders.parquet")
    s = sessionize(o, "o_custkey", "o_orderdate", ["o_orderkey"],
                   SessionRule.minutes(259_200, 525_600), active_col="a", start_col="st")
    r = s.agg(F.sum(F.col("st").cast("long")).alias("n"), F.sum("a").alias("a")).first()
    assert (r.n, r.a) == (7648, 808_788_960)


@pytest.mark.parametrize("cuts", [["2024-01-01"], ["2023-12-01", "2024-01-10", "2024-02-01"]])
def test_resessionize_equals_full_recompute(spark, cuts):
    """Clicks arriving in batches (by ingest time, late ones included) and applied one batch at
    a time give exactly the sessions of one run over all clicks."""
    df = spark.read.parquet(f"{data_dir('sf0.01')}/click_history.parquet")
    cols = ["click_id", "user_id", "click_ts", "session_id", "active_minutes"]
    full = collections.Counter(tuple(r) for r in sessionize(df, "user_id", "click_ts",
                                                            ["click_id"]).select(*cols).collect())
    bounds = [None] + [F.lit(c).cast("timestamp") for c in cuts] + [None]
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingest_ts") >= lo)
        if hi is not None:
            cond = cond & (F.col("ingest_ts") < hi)
        batches.append(df.where(cond))
    earlier = batches[0]
    sessions, states = sessionize_with_states(earlier, "user_id", "click_ts", ["click_id"])
    kept = collections.Counter(tuple(r) for r in sessions.select(
        "click_id", "user_id", "click_ts", "session_id", "active_minutes", F.floor(
            F.unix_seconds("click_ts") / 86400).alias("_chunk")).collect())
    st = {(r.user_id, r._chunk): r for r in states.collect()}
    for arrivals in batches[1:]:
        states_df = spark.createDataFrame(list(st.values()), states.schema)
        replayed, new_states, replay_from = resessionize(
            earlier, states_df, arrivals, "user_id", "click_ts", ["click_id"])
        start = {r.user_id: r._from for r in replay_from.collect()}
        kept = collections.Counter({k: v for k, v in kept.items()
                                    if not (k[1] in start and k[5] >= start[k[1]])})
        kept.update(tuple(r) for r in replayed.select(
            *cols, F.floor(F.unix_seconds("click_ts") / 86400).alias("_chunk")).collect())
        st = {k: v for k, v in st.items() if not (k[0] in start and k[1] >= start[k[0]])}
        st.update({(r.user_id, r._chunk): r for r in new_states.collect()})
        earlier = earlier.unionByName(arrivals)
    got = collections.Counter({k[:5]: v for k, v in kept.items()})
    assert sum(got.values()) == sum(full.values())
    assert got == full


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(clicks=st.lists(st.tuples(st.sampled_from(["a", "b"]),
                                 st.integers(min_value=0, max_value=2 * 86_400),
                                 st.integers(min_value=0, max_value=2)),
                       min_size=2, max_size=30),
       chunk=st.sampled_from([86_400, 3_600, 900]))
def test_resessionize_random_loads(spark, clicks, chunk):
    """Random clicks in random arrival loads (late ones included) give one run's sessions."""
    schema = "user_id string, click_ts timestamp, click_id long"
    rows = [(u, T0 + dt.timedelta(seconds=s), i) for i, (u, s, _) in enumerate(clicks)]
    loads = [[r for r, (_, _, load) in zip(rows, clicks) if load == k] for k in range(3)]
    loads = [ld for ld in loads if ld]
    full = collections.Counter(
        (r.click_id, r.session_id, r.active_minutes) for r in
        sessionize(spark.createDataFrame(rows, schema), "user_id", "click_ts", ["click_id"],
                   chunk_seconds=chunk).collect())
    earlier = spark.createDataFrame(loads[0], schema)
    s, st_df = sessionize_with_states(earlier, "user_id", "click_ts", ["click_id"],
                                      chunk_seconds=chunk)
    kept = {r.click_id: (r.session_id, r.active_minutes, r.user_id,
                         int((r.click_ts.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds())
                         // chunk) for r in s.collect()}
    states = {(r.user_id, r._chunk): r for r in st_df.collect()}
    for load in loads[1:]:
        arrivals = spark.createDataFrame(load, schema)
        replayed, new_states, starts = resessionize(
            earlier, spark.createDataFrame(list(states.values()), st_df.schema), arrivals,
            "user_id", "click_ts", ["click_id"], chunk_seconds=chunk)
        start = {r.user_id: r._from for r in starts.collect()}
        kept = {k: v for k, v in kept.items() if not (v[2] in start and v[3] >= start[v[2]])}
        for r in replayed.collect():
            kept[r.click_id] = (r.session_id, r.active_minutes, r.user_id,
                                int((r.click_ts.replace(tzinfo=dt.timezone.utc) - EPOCH)
                                    .total_seconds()) // chunk)
        states = {k: v for k, v in states.items() if not (k[0] in start and k[1] >= start[k[0]])}
        states.update({(r.user_id, r._chunk): r for r in new_states.collect()})
        earlier = earlier.unionByName(arrivals)
    assert collections.Counter((k, v[0], v[1]) for k, v in kept.items()) == full


def test_resessionizing_replaces_session_columns(spark):
    rows = [("a", T0, 1), ("a", T0 + dt.timedelta(minutes=40), 2)]
    first = sessionize(spark.createDataFrame(rows, SCHEMA), "user_id", "click_ts", ["click_id"])
    again = sessionize(first, "user_id", "click_ts", ["click_id"], SessionRule.minutes(60, 120))
    assert again.columns == ["user_id", "click_ts", "click_id", "session_id", "active_minutes"]
    assert sorted((r.click_id, r.session_id, r.active_minutes) for r in again.collect()) == [
        (1, "a-1", 0), (2, "a-1", 40)]
