"""Data quality analytics for quarantined rows: rule violations, their locations and recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import build_ship_tracks
from wakeline.functions.times import (
    HOUR,
    SECOND,
    epoch_micros,
    from_epoch_micros,
    is_usable_time,
    nearest_micros,
)
from wakeline.operators.joins import Lookup, as_of_join
from wakeline.operators.quantiles import MEDIAN, exact_quantiles
from wakeline.operators.rules import reason_codes
from wakeline.schemas import FIX_KEY, MEASURES
from wakeline.sources.scratch import checkpoint


def deduplicate_rejects(rejects: DataFrame) -> DataFrame:
    """Deduplicate rejects, adding rejection and run counts and the first and last rejection times."""
    return rejects.groupBy("ship_name", "raw_time", *MEASURES, "dq_reason").agg(
        F.count("*").alias("times_rejected"),
        F.count_distinct("elt_rejected_at").alias("n_runs"),
        F.min("elt_rejected_at").alias("first_rejected_at"),
        F.max("elt_rejected_at").alias("last_rejected_at"),
    )


def compute_reason_trend(rejects: DataFrame) -> DataFrame:
    """Count rejected rows and affected ships per day and rule.

    Also reports how many rows failed only that rule, and the rule's share of the day's rejects.
    """
    dated_rejects = rejects.withColumn("reject_day", F.to_date("elt_rejected_at"))
    code_counts = (
        dated_rejects.withColumn("codes", reason_codes("dq_reason"))
        .withColumn("code", F.explode("codes"))
        .groupBy("reject_day", "code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.size("codes") == 1).alias("sole_rows"),
            F.count_distinct(F.nullif("ship_name", F.lit(""))).alias("n_ships"),
        )
    )
    with_totals = code_counts.join(
        dated_rejects.groupBy("reject_day").count(), "reject_day"
    )
    return with_totals.selectExpr(*code_counts.columns, "n_rows / count AS day_share")


def compute_recovery_stats(rejects: DataFrame, fixes: DataFrame) -> DataFrame:
    """Count lost, recovered and already stored reports by their first rejection reason.

    Also reports the median time to recovery, in hours.
    """
    first_rejections = Lookup(
        _filter_valid_keys(rejects)
        .groupBy("ship_name", from_epoch_micros("micros").alias("time_ts"))
        .agg(F.min(F.struct("elt_rejected_at", "dq_reason")).alias("first")),
        FIX_KEY,
    )
    # An outer join cannot broadcast its preserved side, so semi-join down to the few matching fixes first.
    matched_fixes = fixes.join(first_rejections.hinted, list(FIX_KEY), "left_semi")
    delay = epoch_micros("elt_published_at") - epoch_micros("first.elt_rejected_at")
    joined = first_rejections.table.join(matched_fixes, list(FIX_KEY), "left")
    outcomes = checkpoint(
        joined.select("first.dq_reason", (delay / HOUR).alias("hours"))
    )
    counts = outcomes.groupBy("dq_reason").agg(
        F.count("*").alias("n_reports"),
        F.count_if(F.isnull("hours")).alias("n_lost"),
        F.count_if(F.col("hours") > 0).alias("n_recovered"),
        F.count_if(F.col("hours") <= 0).alias("n_already_stored"),
    )
    medians = exact_quantiles(
        outcomes.filter("hours > 0"), ["dq_reason"], ["hours"], MEDIAN
    )
    return counts.join(
        medians.selectExpr("dq_reason", "median AS median_hours"), "dq_reason", "left"
    )


def join_last_known_fixes(rejects: DataFrame, fixes: DataFrame) -> DataFrame:
    """As-of join each rejected report to its ship's last published position, if there is one."""
    reports = (
        _filter_valid_keys(rejects)
        .groupBy("ship_name", "micros")
        .agg(F.count("*").alias("n_rejects"))
    )
    timed_fixes, tracks = build_ship_tracks(fixes)
    return as_of_join(reports, timed_fixes, tracks, ["micros", "lat", "lon"]).select(
        "ship_name",
        from_epoch_micros("micros").alias("reject_ts"),
        "n_rejects",
        from_epoch_micros("match.micros").alias("fix_ts"),
        "match.lat",
        "match.lon",
        (F.expr("micros - match.micros") / SECOND).alias("age_seconds"),
    )


def _filter_valid_keys(rejects: DataFrame) -> DataFrame:
    """Keep rejects with a non-empty ship name and a valid time, and add that time as `micros`."""
    with_valid_keys = rejects.filter(
        (F.col("ship_name") != "") & is_usable_time("raw_time")
    )
    return with_valid_keys.withColumn("micros", nearest_micros("raw_time"))
