"""A topic's clicks as a session table: late clicks, other messages, and a restart."""

from __future__ import annotations

import datetime as dt
import random
import time

from model import sessionize_model
from trailmark.context import fresh_table
from trailmark.sources.messages import MESSAGE_SCHEMA, read_landed_messages
from trailmark.sources.session_table import SessionTable
from trailmark.streaming.sessions import clicks_of, sessionize_stream

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def message(user, ts):
    return f'{{"user_id":"{user}","ts":"{ts:%Y-%m-%dT%H:%M:%SZ}","page":"/"}}'


def test_only_clicks_are_taken(spark):
    # Made-up payloads.
    good = ['{"ts":"2024-01-05T10:15:00Z","value":3,"user_id":" A"}', '\n{"user_id":"b","ts":"2024-01-05T10:15:00Z"} ']
    bad = [None, "", "{", "[1]", '"x"', "{}", '{"user_id":7,"ts":"2024-01-05T10:15:00Z"}', '{"user_id":"","ts":"2024-01-05T10:15:00Z"}',
           '{"user_id":null,"ts":"2024-01-05T10:15:00Z"}', '{"user_id":"a","ts":"2024-02-30T10:15:00Z"}',
           '{"user_id":"a","ts":"2024-01-05T10:15:00z"}', '{"user_id":"a","ts":1704449700}', '[{"user_id":"a","ts":"2024-01-05T10:15:00Z"}]',
           '{"user_id":"a","ts":"2024-01-05T10:15:00Z"} {}', "{'user_id':'a','ts':'2024-01-05T10:15:00Z'}", '{"User_id":"a","ts":"2024-01-05T10:15:00Z"}']
    rows = clicks_of(spark.createDataFrame([(v,) for v in good + bad], "value string")).collect()
    assert sorted(r.user_id for r in rows) == [" A", "b"]


def test_table_is_right_after_every_batch_and_a_restart(spark, tmp_path):
    rng = random.Random(4)
    clicks = [(rng.choice("aab"), START + dt.timedelta(seconds=k * 400 - rng.choice([0, 0, 0, 90_000]))) for k in range(300)]
    table = SessionTable(fresh_table("streamed"), buckets=2)
    for k, end in enumerate([120, 130, 300]):
        begin = [0, 120, 130][k]
        rows = [("t", 0, n, None, message(*clicks[n]), None) for n in range(begin, end)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/part-{k}")
        time.sleep(0.05)
        query = sessionize_stream(read_landed_messages(spark, f"{tmp_path}/in/*"), table, f"{tmp_path}/checkpoint", available_now=True)
        query.awaitTermination(120)
        assert query.exception() is None
        model = sessionize_model([(u, round(t.timestamp() * 1e6), n, n) for n, (u, t) in enumerate(clicks[:end])])
        want = {}
        for name, active, _ in model.values():
            count, total = want.get(name, (0, 0))
            want[name] = count + 1, total + active
        assert {r.session_id: (r.clicks, r.active_minutes) for r in table.sessions(spark).collect()} == want
