"""The user event feed, which reuses the load framework with its own columns, rules and features."""

from pyspark.sql import functions as F

from wakeline.functions.times import SECOND, epoch_micros
from wakeline.load.feed import Feed, StoredTime
from wakeline.operators.rules import Rule


def event_feed() -> Feed:
    """Build the event feed, which derives the value change and elapsed time since each user's previous event."""
    return Feed(
        columns={
            "user_id": "BIGINT",
            "ts": "TIMESTAMP_NTZ",
            "event_id": "BIGINT",
            "value": "DOUBLE",
            "event_type": "STRING",
        },
        entity="user_id",
        time="ts",
        stored_time=StoredTime("ts"),
        prefer_present=["value", "event_type"],
        rules=[
            Rule("user_id_missing", F.isnull("user_id")),
            Rule("ts_missing", F.isnull("ts")),
            # Spark orders NaN above infinity, so the second condition catches both.
            Rule(
                "value_invalid",
                F.expr("value < 0 OR value >= double('inf')"),
                blanks="value",
            ),
        ],
        features={
            "value_change": F.expr("value - previous.value"),
            "gap_seconds": (epoch_micros("ts") - epoch_micros("previous.ts")) / SECOND,
        },
        tracked=["value"],
    )
