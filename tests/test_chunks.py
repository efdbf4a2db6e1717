"""A user's busy day is cut into chunks of a bounded size, and results stay the same."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from model import sessionize_model
from trailmark.operators import chunks
from trailmark.operators.history import nth_click, with_click_rank, with_previous_click
from trailmark.operators.sessions import SessionRule, sessionize


def clicks(spark, rng):
    """One user with bursts and equal times within a day, and a few quiet ones."""
    at = sorted(rng.choice([0, 20_000, 20_001, 70_000]) + int(rng.expovariate(1 / 3000)) for _ in range(3000))
    rows = [("u42", min(x, 86_399) + 86_400, k) for k, x in enumerate(at)]
    rows += [(f"u{rng.randrange(9)}", rng.randrange(200_000), 3000 + k) for k in range(200)]
    return rows, spark.createDataFrame(rows, "user_id string, s long, click_id long").select(
        "user_id", F.timestamp_seconds("s").alias("click_ts"), "click_id")


def test_busy_days_are_cut(spark, monkeypatch):
    monkeypatch.setattr(chunks, "SMALL", 100)
    rows, df = clicks(spark, random.Random(1))
    got = chunks.with_chunks(df.withColumn("_sec", F.unix_seconds("click_ts")), "user_id", "_sec", 86_400)
    sizes = {(r.user_id, r._chunk): (r.n, r.least, r.most, r.seconds) for r in got.groupBy("user_id", "_chunk").agg(
        F.count("*").alias("n"), F.min("_sec").alias("least"), F.max("_sec").alias("most"),
        F.countDistinct("_sec").alias("seconds")).collect()}
    assert sum(n for n, *_ in sizes.values()) == len(rows)
    busy = sorted((chunk, *x) for (user, chunk), x in sizes.items() if user == "u42")
    assert len(busy) > 20 and all(n <= 200 or seconds == 1 for _, n, _, _, seconds in busy)
    assert all(chunk <= least for chunk, _, least, _, _ in busy)
    assert all(a[3] < b[0] for a, b in zip(busy, busy[1:]))
    assert all(chunk % 86_400 == 0 for user, chunk in sizes if user != "u42")


def test_results_do_not_depend_on_the_cuts(spark, monkeypatch):
    monkeypatch.setattr(chunks, "SMALL", 100)
    rows, df = clicks(spark, random.Random(2))
    for rule in (SessionRule.minutes(30, 120), SessionRule.seconds(60, 600)):
        model = sessionize_model([(u, s * 1_000_000, k, k) for u, s, k in rows], rule.gap, rule.cap, rule.unit_seconds)
        got = sessionize(df, order_by=["click_id"], rule=rule).collect()
        assert {r.click_id: (r.session_id, r.active_minutes) for r in got} == {k: v[:2] for k, v in model.items()}
    before, rank, fifth, by_user = {}, {}, {}, {}
    for u, s, k in sorted(rows, key=lambda r: (r[1], r[2])):
        mine = by_user.setdefault(u, [])
        before[k] = mine[-1] if mine else None
        rank[k] = 1 + sum(x < s for x in mine)
        mine.append(s)
        if len(mine) == 1500:
            fifth[u] = k
    got = with_previous_click(df, "user_id", "click_ts", ["click_id"]).select("click_id", F.unix_seconds("prev_click_ts")).collect()
    assert dict(map(tuple, got)) == before
    assert {r.click_id: r.click_rank for r in with_click_rank(df, "user_id", "click_ts").collect()} == rank
    assert {r.user_id: r.click_id for r in nth_click(df, "user_id", "click_ts", ["click_id"], 1500).collect()} == fifth
