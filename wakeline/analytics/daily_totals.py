"""A summary table per ship and day, refreshed incrementally from the published table.

Affected days are recomputed rather than incremented, so refreshes are idempotent and handle
appended, corrected, repaired and deleted fixes in the same way.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.values import sum_or_zero
from wakeline.load.feed import SILVER
from wakeline.operators.pruning import Days
from wakeline.schemas import FIX_COLUMNS
from wakeline.sources.scratch import checkpoint_with_metrics
from wakeline.sources.target import Run, Target, get_changed_days

SHIP_DAYS = "ship_days"
SHIP_DAY_KEYS = ["ship_name", "fix_day"]
SHIP_DAYS_SCHEMA = (
    "ship_name STRING, fix_day DATE, n_fixes BIGINT, first_ts TIMESTAMP_NTZ, "
    "last_ts TIMESTAMP_NTZ, miles DOUBLE, sog_sum DOUBLE, sog_count BIGINT, checksum BIGINT"
)
SOURCE_RUN = "source_run"


def open_daily_totals(spark: SparkSession, location: str) -> Target:
    """Open the summary at `location`, creating an empty one if it does not exist."""
    return Target(
        spark, location, {SHIP_DAYS: SHIP_DAYS_SCHEMA}, {SHIP_DAYS: "fix_day"}
    ).create_if_absent()


def sync_with_target(summary: Target, source: Target) -> None:
    """Update the summary from `source`, reading only the days changed since the last sync."""
    run, latest = summary.begin(), source.latest()
    synced_run = run.base.marks.get(SOURCE_RUN)
    if synced_run != latest.run_no:
        days = (
            Days()
            if synced_run is None
            else get_changed_days(SILVER, source.commit_of(synced_run), latest).coarse()
        )
        _replace_changed_ship_days(
            run, source.read_parts(SILVER, latest.tables.get(SILVER, {}), days), days
        )
        run.commit(marks={SOURCE_RUN: latest.run_no})


def refresh_daily_totals(
    summary: Target, fixes: DataFrame, days: Days | None = None
) -> None:
    """Recompute the summary from `fixes`. Pass the changed `days`, if known, to avoid a full scan."""
    run = summary.begin()
    days = (days or Days()).coarse()
    if _replace_changed_ship_days(run, days.select(fixes, "time_ts"), days):
        run.commit()


def build_daily_change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each summary row in `after` with its `action` relative to `before`: insert, update or keep."""
    action = (
        F.when(F.isnull("earlier"), "insert")
        .when(F.expr("earlier = checksum"), "keep")
        .otherwise("update")
    )
    return after.join(
        before.selectExpr(*SHIP_DAY_KEYS, "checksum AS earlier"), SHIP_DAY_KEYS, "left"
    ).select(
        *[*SHIP_DAY_KEYS, "n_fixes", "first_ts", "last_ts", "miles"],
        F.try_divide("sog_sum", "sog_count").alias("mean_sog"),
        action.alias("action"),
    )


def _replace_changed_ship_days(run: Run, fixes: DataFrame, days: Days) -> bool:
    """Upsert or delete summary rows whose checksum changed, and return whether there were any.

    `fixes` must contain every fix on `days`.
    """
    row_hash = F.xxhash64(*FIX_COLUMNS, *map(F.isnull, FIX_COLUMNS))
    recomputed = fixes.groupBy("ship_name", F.to_date("time_ts").alias("fix_day")).agg(
        F.count("*").alias("n_fixes"),
        F.min("time_ts").alias("first_ts"),
        F.max("time_ts").alias("last_ts"),
        sum_or_zero("distance_traveled").alias("miles"),
        sum_or_zero("sog").alias("sog_sum"),
        F.count("sog").alias("sog_count"),
        F.bit_xor(row_hash).alias("checksum"),
    )
    stored = run.read(SHIP_DAYS, days).selectExpr(*SHIP_DAY_KEYS, "checksum AS earlier")
    diff = recomputed.join(stored, SHIP_DAY_KEYS, "full").filter(
        "checksum IS DISTINCT FROM earlier"
    )
    changed, metrics = checkpoint_with_metrics(diff, n_rows=F.count("*"))
    if metrics["n_rows"]:
        day_counts = run.count_days(SHIP_DAYS, changed)
        run.delete(SHIP_DAYS, changed, SHIP_DAY_KEYS, day_counts.days)
        run.append(SHIP_DAYS, changed.filter("checksum IS NOT NULL"), day_counts)
    return metrics["n_rows"] > 0
