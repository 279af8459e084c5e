"""Coverage gap detection and sessionization of ship reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import MAX_FIX_GAP
from wakeline.functions.times import SECOND, floor_to, from_epoch_micros
from wakeline.functions.values import holds
from wakeline.operators.scans import LastKnown, RunningMax
from wakeline.operators.sequences import build_derived_sequences, scan_derived


def spans(df: DataFrame, *aggregates: Column, pause: int = MAX_FIX_GAP) -> DataFrame:
    """Aggregate rows to a `start` and `end`, in microseconds, per ship and time bucket of width `pause`.

    A gap longer than `pause` cannot fit inside a bucket, so the spans preserve all such gaps.
    Each ship has one span per bucket regardless of its reporting rate, partially aggregated before the shuffle.
    """
    return (
        df.groupBy(floor_to("micros", pause).alias("period"), "ship_name")
        .agg(F.min("micros").alias("start"), F.max("micros").alias("end"), *aggregates)
        .drop("period")
    )


def find_coverage_gaps(reports: DataFrame, pause: int = MAX_FIX_GAP) -> DataFrame:
    """Return gaps longer than `pause` between each ship's consecutive `micros` timestamps."""
    with_previous_end = scan_derived(
        spans(reports, pause=pause), ["ship_name"], "start", since=LastKnown("end")
    )
    gap_micros = F.col("start") - F.col("since")
    return with_previous_end.filter(gap_micros > pause).select(
        "ship_name",
        from_epoch_micros("since").alias("gap_start"),
        from_epoch_micros("start").alias("gap_end"),
        (gap_micros / SECOND).alias("gap_seconds"),
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], pause: int = MAX_FIX_GAP
) -> DataFrame:
    """Merge intervals that overlap or are at most `pause` apart into sessions.

    Input and output both have the `keys` columns, `start`, `end`, `n_fixes` and `max_sog`.
    """
    intervals, sequences = build_derived_sequences(intervals, keys, "start")
    with_max_end = sequences.scan(intervals, ["end"], reach=RunningMax("end"))
    with_previous_end = sequences.scan(
        with_max_end, ["end"], heard_until=LastKnown("reach")
    )
    is_same_session = holds(F.col("start") - F.col("heard_until") <= pause)
    return (
        sequences.label_runs(with_previous_end, ~is_same_session, ["start"], ["end"])
        .groupBy(*keys, "first.start")
        .agg(
            F.max("end").alias("end"),
            F.sum("n_fixes").alias("n_fixes"),
            F.max("max_sog").alias("max_sog"),
        )
    )
