"""A named session table that is kept up to date as clicks arrive in loads.

Three catalog tables belong together: ``<name>`` with one row per click, ``<name>_states`` with each user's
session state at the end of each day, and ``<name>_loads``, the ledger of loads. A view, ``<name>_summary``,
has one row per session.

A load replays only the users that it has clicks of, each from the day of its earliest new click on and
starting from the stored state of the day before. The first two tables are partitioned by a bucket of users
and by a period of days, and only partitions that hold replayed clicks are written again: one click from
long ago rewrites the history of its bucket and of no other.

A load is safe to repeat. Its new partitions are first written aside and entered in the ledger as ``staged``;
only then they replace the old ones, and the load is entered as ``published``. If a run fails in between,
the next one copies the staged partitions again, so that clicks and states always end up as of the same
load. A load that was published before changes nothing. One load at a time may run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.context import fresh_path
from trailmark.functions.time import utc_date
from trailmark.operators.sessions import STATE_COLUMNS, SessionRule, resessionize
from trailmark.sources import tables


@dataclass(frozen=True)
class SessionTable:
    """``columns`` lists the click columns to keep, with their types; among them are ``user_id`` and
    ``click_ts``. ``order_by`` names those that order clicks of equal time. The number of ``buckets`` and
    the ``days`` in a partition can't change once the table exists; the larger the table, the more buckets and
    the fewer days keep partitions of a size that is cheap to write again."""

    name: str
    rule: SessionRule = SessionRule()
    columns: dict[str, str] = field(default_factory=lambda: {"user_id": "STRING", "click_ts": "TIMESTAMP"})
    order_by: tuple[str, ...] = ()
    buckets: int = 8
    days: int = 28

    def load(self, spark: SparkSession, clicks: DataFrame, load_id: str) -> bool:
        """Add a load of clicks, unless one with the same id is in the table; false if it is.

        Clicks without a user or a time are left out. The first load creates the table."""
        self._create(spark)
        self._finish_staged(spark)
        ledger = self._current(spark, f"{self.name}_loads")
        if not ledger.where(F.col("load_id") == load_id).isEmpty():
            return False
        staged = self._stage(spark, clicks.where("user_id IS NOT NULL AND click_ts IS NOT NULL"))
        self._enter(spark, load_id, "staged", staged)
        self._publish(spark, staged)
        self._enter(spark, load_id, "published", staged)
        return True

    def clicks(self, spark: SparkSession) -> DataFrame:
        """One row per click, with ``session_id`` and ``active_minutes`` (or seconds, by the rule's unit)."""
        return self._current(spark, self.name).select(*self.columns, "session_id", "active_minutes")

    def sessions(self, spark: SparkSession) -> DataFrame:
        """One row per session."""
        self._current(spark, self.name)
        return spark.table(f"{self.name}_summary")

    def _current(self, spark: SparkSession, table: str) -> DataFrame:
        """A table read anew: another session, such as a stream's, may have replaced files of it."""
        spark.catalog.refreshTable(table)
        return spark.table(table)

    def _create(self, spark: SparkSession) -> None:
        if spark.catalog.tableExists(f"{self.name}_summary"):
            return
        kept = ", ".join(f"`{c}` {kind}" for c, kind in self.columns.items())
        place = "user_bucket INT, period DATE"
        keys = ["user_bucket", "period"]
        tables.create_partitioned_table(
            spark, self.name, f"{kept}, session_id STRING, active_minutes BIGINT, {place}", keys)
        tables.create_partitioned_table(
            spark, f"{self.name}_states", "user_id STRING, _chunk BIGINT, exit_total BIGINT, last_sec BIGINT, "
                                          f"sessions_so_far BIGINT, {place}", keys)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{self.name}_loads` "
                  "(load_id STRING, step STRING, staged STRING, entered TIMESTAMP) USING parquet")
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{self.name}_summary` AS SELECT session_id, user_id, "
                  "min(click_ts) AS session_start, max(click_ts) AS session_end, count(*) AS clicks, "
                  f"sum(active_minutes) AS active_minutes FROM `{self.name}` GROUP BY session_id, user_id")

    def _bucket(self) -> Column:
        return F.pmod(F.hash("user_id"), F.lit(self.buckets))

    def _period(self, day: Column) -> Column:
        """The first day of the partition that a day belongs to."""
        number = F.unix_date(day)
        return F.date_from_unix_date((number - F.pmod(number, F.lit(self.days))).cast("int"))

    def _stage(self, spark: SparkSession, clicks: DataFrame) -> str:
        """Write every partition that the clicks change, as it will be, to a new folder."""
        new = clicks.select(*[F.col(c).cast(kind).alias(c) for c, kind in self.columns.items()])
        path = fresh_path(spark, f"{self.name}-load")
        tables.write_parquet(new, f"{path}/arrivals")
        new = spark.read.parquet(f"{path}/arrivals")

        # One row per bucket at most: the first period in which it changes.
        first = {r.user_bucket: r.period for r in new.groupBy(self._bucket().alias("user_bucket"))
                 .agg(self._period(F.min(utc_date("click_ts"))).alias("period")).collect()}
        changed = F.lit(False)
        for bucket, period in first.items():
            changed = changed | ((F.col("user_bucket") == bucket) & (F.col("period") >= F.lit(period)))
        stored = self._current(spark, self.name).where(changed)
        every_state = self._current(spark, f"{self.name}_states").where(F.col("user_bucket").isin(*first) if first else F.lit(False))

        sessions, states, starts = resessionize(
            stored.select(*self.columns), every_state.select("user_id", *STATE_COLUMNS), new, "user_id", "click_ts",
            self.order_by, self.rule)

        def others(rows: DataFrame, day: Column) -> DataFrame:
            """Rows of the changed partitions that are not replayed; days are counted from 1970."""
            known = rows.withColumn("_day", day).join(starts, "user_id", "left")
            return known.where(F.col("_from").isNull() | (F.col("_day") < F.col("_from"))).select(*rows.columns)

        def placed(rows: DataFrame, day: Column) -> DataFrame:
            return rows.withColumn("user_bucket", self._bucket()).withColumn("period", self._period(day))

        clicked, ended = F.unix_date(utc_date("click_ts")), F.date_from_unix_date(F.col("_chunk").cast("int"))
        sessions = others(stored, clicked).unionByName(placed(sessions, utc_date("click_ts")))
        states = others(every_state.where(changed), F.col("_chunk")).unionByName(placed(states, ended))
        for rows, folder in ((sessions, "sessions"), (states, "states")):
            tables.write_parquet(tables.clustered(rows, ["user_bucket", "period"]), f"{path}/{folder}")
        return path

    def _publish(self, spark: SparkSession, staged: str) -> None:
        """Replace the changed partitions of both tables; doing so again gives the same."""
        for folder, table in (("sessions", self.name), ("states", f"{self.name}_states")):
            tables.overwrite_partitions(spark.read.schema(spark.table(table).schema).parquet(f"{staged}/{folder}"), table)

    def _finish_staged(self, spark: SparkSession) -> None:
        """Publish the load that was interrupted after it had been staged, if there is one."""
        steps = self._current(spark, f"{self.name}_loads").groupBy("load_id", "staged").agg(F.count("*").alias("steps"))
        for row in steps.where("steps = 1").collect():
            self._publish(spark, row.staged)
            self._enter(spark, row.load_id, "published", row.staged)

    def _enter(self, spark: SparkSession, load_id: str, step: str, staged: str) -> None:
        entry = spark.range(1).select(F.lit(load_id).alias("load_id"), F.lit(step).alias("step"),
                                      F.lit(staged).alias("staged"), F.current_timestamp().alias("entered"))
        entry.write.insertInto(f"{self.name}_loads")
