"""Orchestrates a single load run, from a DataFrame of reports to a commit on the target."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import timestamp_literal
from wakeline.functions.values import any_true, holds
from wakeline.load import stages
from wakeline.load.feed import LOOKBACK, REJECTS, SILVER, Feed
from wakeline.operators.joins import Lookup
from wakeline.operators.keys import (
    KeyViolationError,
    find_key_violations,
    require_new_unique_keys,
)
from wakeline.operators.pruning import DayCounts
from wakeline.session import run_concurrently
from wakeline.sources.scratch import cached, observe_metrics
from wakeline.sources.target import Run, Target

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """Row counts for a load run.

    `delta_rows` counts the extracted rows, which split into `clean_rows` and `rejected_rows`. Of the
    clean rows, `published_rows` were eligible for publishing and `appended_rows` had a new key.
    `lookback_rows` is the number of entities in the target before the run.
    """

    run_no: int
    delta_rows: int
    clean_rows: int
    rejected_rows: int
    published_rows: int
    appended_rows: int
    lookback_rows: int


def get_target(spark: SparkSession, location: str, feed: Feed) -> Target:
    """Return the feed's target at `location` for reading, without creating it."""
    return Target(spark, location, feed.table_schemas, feed.table_times)


def get_or_create_target(
    spark: SparkSession,
    location: str,
    feed: Feed,
    seed: Mapping[str, str] | None = None,
) -> Target:
    """Return the feed's target at `location`, creating it (from `seed`, if given) if it does not exist."""
    return get_target(spark, location, feed).create_if_absent(seed)


def log_stage(stage: str, n_rows: int) -> None:
    """Log a stage's row count. This is the default progress callback."""
    logger.info("%s: %d rows", stage, n_rows)


def run_load(
    reports: DataFrame,
    target: Target,
    feed: Feed,
    *,
    remember_rejects: bool = False,
    full_refresh: bool = False,
    marks: Mapping | None = None,
    stamp: datetime | None = None,
    on_stage: Callable[[str, int], None] = log_stage,
) -> LoadSummary:
    """Publish new, valid reports and quarantine invalid ones in a single atomic commit.

    Args:
        reports: Rows with the feed's columns. May contain duplicates or already published rows.
        target: The target to publish to.
        feed: The feed definition: columns, rules and features.
        remember_rejects: Skip previously rejected reports, which makes reruns idempotent.
            Otherwise they are revalidated against the adjacent reports in the new batch, and are
            either published or quarantined again.
        full_refresh: Overwrite the target's contents instead of appending.
        marks: Progress markers to record in the same commit, for use by later runs.
        stamp: The run timestamp written to both outputs. Defaults to the current time.
        on_stage: Called with the name and row count of each completed stage.
    """
    run = target.begin(stamp)
    if full_refresh:
        for table in feed.table_schemas:
            run.discard(table)

    reports = stages.normalize_entity(reports.select(*feed.columns), feed)
    (counts, existing_keys, conflicting_keys), lookback = run_concurrently(
        reports.sparkSession,
        lambda: _get_day_counts_and_existing_keys(run, reports, feed),
        lambda: _load_lookback(run, feed),
    )
    tracks = stages.build_tracks(reports, feed, counts.total)
    delta = stages.filter_unpublished(
        tracks.sliced(reports), existing_keys, feed, as_reported=not remember_rejects
    )
    delta = stages.keep_most_complete(delta, feed, tracks)
    if remember_rejects:
        delta = stages.exclude_known_rejects(
            delta, run.read(REJECTS, counts.days), feed
        )

    # Cache here because both outputs derive from this DataFrame. Its source files are immutable, so
    # a partition lost to an executor failure is recomputed with the same rows.
    with cached(stages.validate(delta, feed, tracks)) as validated:
        observed, observation = observe_metrics(
            validated, delta_rows=F.count("*"), rejected_rows=F.count_if("rejected")
        )
        quarantine(run, observed.filter("rejected"), feed, counts)
        metrics = observation.get | {
            "lookback_rows": lookback.n_rows if lookback else 0
        }
        metrics["clean_rows"] = metrics["delta_rows"] - metrics["rejected_rows"]
        on_stage("extracted", metrics["delta_rows"])
        on_stage("clean", metrics["clean_rows"])
        on_stage("quarantined", metrics["rejected_rows"])
        on_stage("lookback", metrics["lookback_rows"])

        enriched = stages.with_features(
            validated.filter("NOT rejected"), feed, tracks, lookback
        )
        metrics |= _publish_in_order(run, enriched, feed, conflicting_keys, counts)
        on_stage("enriched", metrics["published_rows"])

    summary = LoadSummary(run_no=run.base.run_no + 1, **metrics)
    run.commit(asdict(summary), marks)
    on_stage("appended", summary.appended_rows)
    return summary


def quarantine(
    run: Run, rejects: DataFrame, feed: Feed, counts: DayCounts | None = None
) -> None:
    """Append rejected reports to the rejects table with the run timestamp."""
    rows = rejects.withColumnRenamed(feed.time, "raw_time")
    run.append(
        REJECTS,
        rows.withColumn("elt_rejected_at", timestamp_literal(run.stamp)),
        counts,
    )


def with_run_timestamp(rows: DataFrame, run: Run) -> DataFrame:
    """Add the run timestamp as `elt_published_at`. It is a literal, so every write gets the same value."""
    return rows.withColumn("elt_published_at", timestamp_literal(run.stamp))


def publish(run: Run, rows: DataFrame, feed: Feed, existing_keys: DataFrame) -> None:
    """Append rows from any source to the silver table with the run timestamp.

    Raises KeyViolationError if a written key is null, duplicated or already in `existing_keys`.
    The run must not be committed after that error.
    """
    require_new_unique_keys(
        run.append(SILVER, with_run_timestamp(rows, run)),
        existing_keys,
        feed.stored_key,
    )


def _publish_in_order(
    run: Run, enriched: DataFrame, feed: Feed, taken: DataFrame, counts: DayCounts
) -> dict:
    """Like `publish`, but use each report's predecessor to count rows and check keys without an extra pass.

    Keys are unique if each row's time is later than the previous row's.
    """
    previous_time, current_time = stages.stored_times(feed)
    stored_time = F.col(feed.stored_time.name)
    is_eligible = ~F.col("displaced")
    rows = (
        enriched.withColumns(
            {feed.stored_time.name: current_time, "time_before": previous_time}
        )
        .join(
            taken.select(*feed.stored_key, F.lit(True).alias("taken")),
            feed.stored_key,
            "left",
        )
        .withColumn(
            "is_new",
            is_eligible
            & F.isnull("taken")
            & ~holds(stored_time == F.col("time_before")),
        )
    )
    is_key_violation = any_true(
        [*map(F.isnull, feed.stored_key), stored_time < F.col("time_before")]
    )
    rows, observation = observe_metrics(
        rows,
        published_rows=F.count_if(is_eligible),
        appended_rows=F.count_if("is_new"),
        faulty_rows=F.count_if(F.col("is_new") & is_key_violation),
    )
    written = run.append(SILVER, with_run_timestamp(rows.filter("is_new"), run), counts)
    metrics = observation.get
    if metrics.pop("faulty_rows"):
        raise KeyViolationError(find_key_violations(written, taken, feed.stored_key))
    return metrics


def _get_day_counts_and_existing_keys(
    run: Run, reports: DataFrame, feed: Feed
) -> tuple[DayCounts, DataFrame, DataFrame]:
    """Return daily report counts, the batch's already published keys, and those that extraction may not filter out."""
    counts = DayCounts.of(reports, feed.time)
    silver = run.read(SILVER, counts.days)
    if run.is_unwritten(SILVER, counts.days):
        return counts, silver, silver
    existing_keys = stages.build_existing_key_set(reports, silver, feed, counts)
    return (
        counts,
        existing_keys.hinted,
        stages.find_normalized_key_conflicts(reports, existing_keys, feed).hinted,
    )


def _load_lookback(run: Run, feed: Feed) -> Lookup | None:
    """Load each entity's latest published row, kept in its own table to avoid scanning the full history."""
    if run.is_unwritten(SILVER):
        return None
    latest = run.refresh_digest(
        LOOKBACK, SILVER, lambda rows: stages.get_latest_published(rows, feed)
    )
    return stages.build_lookback(latest, feed)
