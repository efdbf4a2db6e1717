"""External tables, landed files and session tables."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from conftest import data_dir
from trailmark.sources import tables

UTC = dt.timezone.utc

# Made-up log lines covering each parsing rule.
LOG_LINES = [
    "2024-01-05T10:15:00Z,u1",
    "2024-01-05T10:16:00Z,u1\r",
    '"2024-01-05T10:17:00Z","u2"',
    "2024-01-05T10:18:00Z,u3,ref=/x",
    "2024-01-05T10:19:00Z,",
    "2024-01-05T10:20:00Z",
    "2024-02-30T10:15:00Z,u4",
    "2024-01-05T10:15:00.5Z,u5",
    "2024-01-05T10:15:00+01:00,u6",
    " 2024-01-05T10:15:00Z,u7",
    "CLICK_TIMESTAMP,USER_ID",
    "",
    "\r",
    "2024-01-05T10:21:00Z,u8 ",
    "2024-01-05t10:16:00z,u9",
    "+12024-01-05T10:22:00Z,u9",
    "   ",
    '""',
]


def _name():
    return "t_" + uuid.uuid4().hex[:10]


def test_land_and_read_lines_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(), "lines")
    lines = spark.createDataFrame([(x,) for x in LOG_LINES], "line string").repartition(3)
    tables.land_lines(lines, "line", path)
    back = tables.read_lines(spark, path)
    assert collections.Counter(r.line for r in back.collect()) == collections.Counter(LOG_LINES)
    assert all(r.src_file.startswith("file:") for r in back.collect())


def test_orc_external_round_trip(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/click_history.parquet")
    path = os.path.join(tempfile.mkdtemp(), "orc")
    tables.write_orc(df, path)
    back = tables.register_external_table(spark, _name(), path, "orc")
    assert sorted(back.collect()) == sorted(df.collect())


def test_user_partitions_keep_exact_text(spark):
    # Made-up user ids that partition inference would change: digits, spaces, case.
    users = ["007", "7", "u1 ", " u1", "U1", "u1"]
    rows = [(i, u, dt.datetime(2024, 1, 1, tzinfo=UTC), f"{u}-1", 0) for i, u in enumerate(users)]
    df = spark.createDataFrame(
        rows, "click_id long, user_id string, click_ts timestamp, session_id string, "
              "active_minutes long")
    name = _name()
    tables.create_partitioned_table(
        spark, name, "click_id BIGINT, click_ts TIMESTAMP, session_id STRING, "
                     "active_minutes BIGINT, user_id STRING", ["user_id"])
    tables.append_partitioned(df.where(F.col("click_id") < 3), name, ["user_id"])
    tables.append_partitioned(df.where(F.col("click_id") >= 3), name, ["user_id"])
    back = spark.table(name)
    assert sorted((r.click_id, r.user_id) for r in back.collect()) == list(enumerate(users))
    one = back.where(F.col("user_id") == "u1 ")
    assert [r.click_id for r in one.collect()] == [2]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()


def test_many_small_partitions_are_written_side_by_side(spark):
    before = {key: spark.conf.get(key, None) for key in tables.MANY_FOLDERS}
    table = f"t_{uuid.uuid4().hex[:8]}"
    tables.create_partitioned_table(spark, table, "note STRING, user_id STRING", ["user_id"])
    rows = spark.range(2000).selectExpr("sha2(string(id), 512) AS note", "concat('u', id % 40) AS user_id")
    tables.append_partitioned(rows, table, ["user_id"])
    assert spark.table(table).groupBy("user_id").count().where("count = 50").count() == 40
    files = [f.removeprefix("file:") for f in spark.table(table).inputFiles()]
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1  # the numbers of the tasks
    folder = os.path.dirname("/" + files[0].lstrip("/"))
    assert not [f for f in os.listdir(folder) if f.endswith(".crc")]
    assert before == {key: spark.conf.get(key, None) for key in tables.MANY_FOLDERS}


def test_parquet_write_refuses_existing_folder(spark):
    path = os.path.join(tempfile.mkdtemp(), "out")
    df = spark.range(3)
    tables.write_parquet(df, path)
    try:
        tables.write_parquet(df, path)
        raised = False
    except Exception:
        raised = True
    assert raised


def test_overwrite_partitions_keeps_the_others(spark):
    name = _name()
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k long, v string, p int")
    tables.overwrite_table(df, name, ["p"])
    tables.overwrite_partitions(spark.createDataFrame([(9, "z", 20)], "k long, v string, p int"),
                                name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [
        (1, "a", 10), (3, "c", 30), (9, "z", 20)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_incremental_session_tables_equal_one_run(spark):
    from trailmark.operators.sessions import sessionize
    from trailmark.plans.sessions import CLICK_COLUMNS, SESSION_COLUMNS, incremental_sessions
    feed = spark.read.parquet(f"{data_dir('odd')}/click_history.parquet").select(*CLICK_COLUMNS)
    cut = [F.lit(c).cast("timestamp") for c in ("2023-12-15", "2024-01-20")]
    loads = [feed.where(F.col("ingest_ts") < cut[0]),
             feed.where((F.col("ingest_ts") >= cut[0]) & (F.col("ingest_ts") < cut[1])),
             feed.where(F.col("ingest_ts") >= cut[1])]
    got = collections.Counter(tuple(r) for r in incremental_sessions(spark, loads).collect())
    full = sessionize(feed, "user_id", "click_ts", ["click_id"]).select(*SESSION_COLUMNS)
    assert got == collections.Counter(tuple(r) for r in full.collect())


def test_bucketed_sessions_aggregate_per_user_without_shuffle(spark):
    df = spark.createDataFrame(
        [(i, f"u{i % 7}", dt.datetime(2024, 1, 1 + i % 3, tzinfo=UTC), 1) for i in range(60)],
        "click_id long, user_id string, click_ts timestamp, active_minutes long")
    df = df.withColumn("activity_date", F.to_date("click_ts"))
    name = _name()
    tables.save_bucketed(df, name, "activity_date", "user_id", ["user_id", "click_ts"], 4)
    report = spark.table(name).groupBy("user_id").agg(F.sum("active_minutes").alias("m"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert sorted((r.user_id, r.m) for r in report.collect()) == sorted(
        (f"u{k}", len([i for i in range(60) if i % 7 == k])) for k in range(7))


def test_arrivals_without_usable_clicks_change_nothing(spark):
    from trailmark.context import fresh_path, fresh_table
    from trailmark.sources.session_table import SessionTable
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/click_history.parquet").select("user_id", "click_ts")
    table = SessionTable(fresh_table("s"))
    table.load(spark, feed, "feed")
    before = sorted(tuple(r) for r in table.clicks(spark).collect())
    # A made-up load whose only click has no user.
    table.load(spark, spark.createDataFrame([(None, dt.datetime(2024, 1, 1, tzinfo=UTC))], feed.schema), "empty")
    assert sorted(tuple(r) for r in table.clicks(spark).collect()) == before
    assert fresh_path(spark, "x").startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
    assert fresh_table("t") != fresh_table("t")
