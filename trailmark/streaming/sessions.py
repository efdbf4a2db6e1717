"""Sessions of clicks that arrive as JSON messages.

Every micro-batch is one load of a session table, so late clicks are put in their place however late they
are, and sessions that a batch changes are current when it ends. State is kept in the table, not in the
running query: a user's history is never held in a task's memory, and the query can be stopped, moved or
given other batch limits at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailmark.functions.time import parse_log_time
from trailmark.operators.documents import is_one_json_value
from trailmark.sources.session_table import SessionTable
from trailmark.streaming.ingest import TRIGGER_SECONDS, start


def clicks_of(messages: DataFrame, value: str = "value") -> DataFrame:
    """``user_id`` and ``click_ts`` of each message that is a click.

    A click is one JSON object with the text fields ``user_id``, which must not be empty, and ``ts``, a
    valid UTC time in the form ``2024-01-05T10:15:00Z``. Repeated messages are separate clicks."""
    whole = F.from_json(value, "variant", {"allowSingleQuotes": "false"})

    def text_field(name: str):
        found = F.try_variant_get(F.col("_click"), f"$.{name}", "variant")
        return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(F.col("_click"), f"$.{name}", "string"))

    parsed = messages.where(is_one_json_value(value)).select(whole.alias("_click"))
    return (parsed.select(text_field("user_id").alias("user_id"), parse_log_time(text_field("ts")).alias("click_ts"))
            .where("user_id <> '' AND click_ts IS NOT NULL"))


def sessionize_stream(messages: DataFrame, table: SessionTable, checkpoint: str,
                      trigger_seconds: int | None = TRIGGER_SECONDS, available_now: bool = False,
                      query_name: str | None = None) -> StreamingQuery:
    """Start a query that keeps ``table`` up to date with the clicks in a stream of messages.

    A batch that was running when the query stopped is run again after a restart from the same
    ``checkpoint``, and counts once."""

    def load(batch: DataFrame, batch_id: int) -> None:
        table.load(batch.sparkSession, clicks_of(batch), f"{checkpoint} batch {batch_id}")

    return start(messages, load, checkpoint, trigger_seconds, available_now, query_name)
