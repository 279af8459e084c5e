"""Maintenance jobs for an existing vessel target: validated appends, corrections, repairs, rollbacks and compaction."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import epoch_micros
from wakeline.functions.values import any_true
from wakeline.load import stages
from wakeline.load.feed import REJECTS, SILVER, Feed
from wakeline.load.runner import with_run_timestamp
from wakeline.load.vessels import motion_features
from wakeline.operators.joins import Lookup
from wakeline.operators.keys import find_key_violations
from wakeline.operators.pruning import DayCounts, Days, stored_among
from wakeline.operators.scans import LastKnown, Previous
from wakeline.operators.sequences import Sequences
from wakeline.schemas import FIX_KEY, MEASURES
from wakeline.sources.scratch import cached, checkpoint_with_metrics, materialize
from wakeline.sources.target import Target

STALE_TOLERANCE = 0.001


@dataclass(frozen=True)
class MergeResult:
    """The rows inserted and updated by a merge, as written to the target."""

    inserted: DataFrame
    updated: DataFrame


@dataclass(frozen=True)
class RollbackResult:
    """The rows a rollback deleted from each table, and the repaired rows as written to the target."""

    deleted_fixes: DataFrame
    deleted_rejects: DataFrame
    repaired: DataFrame


def try_append_batch(rows: DataFrame, target: Target, feed: Feed) -> DataFrame:
    """Append already processed rows as is, unless any key is null, duplicated or already published.

    Returns the key violations. If there are any, nothing is written.
    """
    run = target.begin()
    day_counts = run.count_days(SILVER, rows)
    silver = run.read(SILVER, day_counts.days)
    existing_keys = stored_among(
        rows.select(*feed.stored_key), silver, feed.stored_time.name, day_counts
    )
    invalid_keys = find_key_violations(rows, existing_keys, feed.stored_key)
    violations, metrics = checkpoint_with_metrics(invalid_keys, n_keys=F.count("*"))
    if not metrics["n_keys"]:
        run.append(SILVER, with_run_timestamp(rows, run), day_counts)
        run.commit()
    return violations


def merge_corrections(reports: DataFrame, target: Target, feed: Feed) -> MergeResult:
    """Upsert valid reports into the published table, inserting new keys and updating existing measures.

    A null measure never overwrites a stored value. Only changed rows get the run timestamp. Their
    derived columns are left unchanged; use `repair_motion` to recompute them.
    """
    run = target.begin()
    day_counts = DayCounts.of(reports, feed.time)
    pruned_silver = run.read(SILVER, day_counts.days)
    existing_keys = stages.build_existing_key_set(
        stages.normalize_entity(reports, feed), pruned_silver, feed, day_counts
    )
    existing_rows = existing_keys.among(pruned_silver)
    with cached(stages.dry_run(reports, feed)) as incoming:
        matched = existing_keys.among(incoming)
        corrections = matched.select(
            *feed.stored_key, F.struct(*feed.measures).alias("offered")
        )
        merged_measures = {
            name: F.coalesce(f"offered.{name}", name) for name in feed.measures
        }
        has_changed = any_true(
            ~value.eqNullSafe(F.col(name)) for name, value in merged_measures.items()
        )
        updates = (
            existing_rows.join(corrections, feed.stored_key)
            .filter(has_changed)
            .withColumns(merged_measures)
        )
        candidates, new_rows = existing_keys.split(incoming)
        inserts = new_rows.unionByName(
            stages.exclude_existing_keys(candidates, existing_keys.hinted, feed)
        )
        updated = run.upsert(SILVER, with_run_timestamp(updates, run), feed.stored_key)
        inserted = run.append(SILVER, with_run_timestamp(inserts, run), day_counts)
    run.commit()
    return MergeResult(inserted, updated)


def find_stale_motion(
    fixes: DataFrame, tolerance: float = STALE_TOLERANCE
) -> DataFrame:
    """Return fixes whose derived columns are inconsistent with their current predecessor, with recomputed values."""

    def is_stale(stored: Column, recomputed: Column) -> Column:
        return (F.abs(stored - recomputed) > tolerance) | (
            stored.isNull() != recomputed.isNull()
        )

    with_micros = fixes.withColumn("micros", epoch_micros("time_ts"))
    with_previous = Sequences(with_micros, ["ship_name"], ["micros"]).scan(
        with_micros, previous=Previous(*MEASURES)
    )
    features = motion_features()
    any_stale = any_true(
        is_stale(F.col(name), recomputed) for name, recomputed in features.items()
    )
    return with_previous.filter(any_stale).withColumns(features).select(*fixes.columns)


def repair_motion(target: Target) -> DataFrame:
    """Recompute derived columns left stale by late-arriving reports. Returns the repaired rows."""
    run = target.begin()
    repaired = run.upsert(SILVER, find_stale_motion(run.read(SILVER)), FIX_KEY)
    run.commit()
    return repaired


def roll_back(target: Target, runs: DataFrame) -> RollbackResult:
    """Atomically delete all silver and reject rows written by the runs listed in the `run_at` column.

    A fix that follows a deleted one has its motion features recomputed from its new predecessor,
    and keeps its original run timestamp.
    """
    run = target.begin()
    rollback_runs = Lookup(
        runs.select("run_at", F.lit(True).alias("undone")).distinct(), ["run_at"]
    )
    silver = run.read(SILVER).withColumns(
        {"run_at": F.col("elt_published_at"), "micros": epoch_micros("time_ts")}
    )
    with_previous = Sequences(silver, ["ship_name"], ["micros"]).scan(
        rollback_runs.join(silver, "left"),
        before=Previous("undone"),
        previous=LastKnown(F.when(F.isnull("undone"), F.struct(*MEASURES))),
    )
    affected = with_previous.filter("undone OR before.undone").withColumns(
        {
            name: F.when(F.col("undone"), F.col(name)).otherwise(expr)
            for name, expr in motion_features().items()
        }
    )
    fixes = materialize(affected.select(*run.read(SILVER).columns, "undone"))
    rejects = rollback_runs.join(
        run.read(REJECTS).withColumn("run_at", F.col("elt_rejected_at")), "left_semi"
    ).drop("run_at")
    run.delete(SILVER, fixes, FIX_KEY, Days.of(fixes, "time_ts"))
    run.delete(REJECTS, rejects, ["elt_rejected_at"], Days.of(rejects, "raw_time"))
    repaired = run.append(SILVER, fixes.filter("undone IS NULL"))
    run.commit()
    return RollbackResult(fixes.filter("undone").drop("undone"), rejects, repaired)


def compact(target: Target, feed: Feed) -> None:
    """Compact the published table by day, leaving few files and at most one directory per day."""
    target.compact(SILVER, [F.to_date(feed.stored_time.name), *feed.stored_key])
