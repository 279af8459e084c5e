"""Load stages. Each is a DataFrame transformation that does not modify the target.

normalize_entity -> filter_unpublished -> keep_most_complete -> validate -+-> enrich -> to_published_rows
                                                                          +-> rejects
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import holds
from wakeline.load.feed import Feed
from wakeline.operators.joins import Lookup
from wakeline.operators.keys import (
    latest_per_key,
    most_complete_first,
    top_per_key,
    exclude_stored_keys,
)
from wakeline.operators.membership import KeySet
from wakeline.operators.pruning import DayCounts, stored_among
from wakeline.operators.rules import apply_rules
from wakeline.operators.scans import Previous
from wakeline.operators.sequences import Sequences
from wakeline.sources.tables import ROW_INDEX

RAW_ENTITY = "raw_entity"


def normalize_entity(reports: DataFrame, feed: Feed) -> DataFrame:
    """Normalize the entity column to its published form, keeping the original value in `raw_entity`."""
    return reports.withColumns(
        {RAW_ENTITY: F.col(feed.entity), feed.entity: feed.clean_entity(feed.entity)}
    )


def build_tracks(
    reports: DataFrame, feed: Feed, n_rows: int | None = None
) -> Sequences:
    """Build per-entity sequences ordered by time, for scanning reports after deduplication."""
    return Sequences(reports, [feed.entity], [feed.time], n_rows)


def build_tracks_with_duplicates(reports: DataFrame, feed: Feed) -> Sequences:
    """Build per-entity sequences ordered by time, with tiebreakers for duplicate reports."""
    order_by = [feed.time, RAW_ENTITY, *feed.measures]
    if ROW_INDEX in reports.columns:
        order_by.append(ROW_INDEX)
    return Sequences(clean_measures(reports, feed), [feed.entity], order_by)


def find_overlapping_keys(
    reports: DataFrame, silver: DataFrame, feed: Feed, counts: DayCounts | None = None
) -> DataFrame:
    """Return the published keys that match a report, using either its raw or its normalized entity.

    A run needs no other keys from `silver`, and only the days covered by the reports are read.
    Passing precomputed daily `counts` saves a pass over the data.
    """
    time = feed.stored_time
    entity_variants = F.array_distinct(
        F.array(RAW_ENTITY, feed.clean_entity(RAW_ENTITY))
    )
    raw_keys = reports.select(
        RAW_ENTITY, time.from_reported(feed.time).alias(time.name)
    )
    return stored_among(
        raw_keys.select(F.explode(entity_variants).alias(feed.entity), time.name),
        silver,
        time.name,
        counts,
    )


def build_existing_key_set(
    reports: DataFrame, silver: DataFrame, feed: Feed, counts: DayCounts | None = None
) -> KeySet:
    """Compute `find_overlapping_keys` once, as a key set that can be reused across joins."""
    return KeySet(find_overlapping_keys(reports, silver, feed, counts))


def filter_unpublished(
    reports: DataFrame, silver: DataFrame, feed: Feed, as_reported: bool = True
) -> DataFrame:
    """Return the reports whose key is not in `silver`.

    Published entities are normalized, while `as_reported` matches on the raw entity. In that mode, a
    report with a padded name counts as new in every run and is only dropped just before publishing.
    """
    entity = F.col(RAW_ENTITY if as_reported else feed.entity)
    join_key = [entity, feed.stored_time.from_reported(feed.time)]
    return exclude_stored_keys(reports, join_key, silver.select(*feed.stored_key))


def find_normalized_key_conflicts(
    reports: DataFrame, taken: KeySet, feed: Feed
) -> KeySet:
    """Return at least the `taken` keys that `filter_unpublished` can miss because normalization changed the entity.

    There are few of them, so filtering them out does not require another shuffle of the batch.
    """
    if taken.is_small:
        return taken
    changed_reports = reports.filter(~F.col(RAW_ENTITY).eqNullSafe(F.col(feed.entity)))
    stored_time = feed.stored_time.from_reported(feed.time).alias(feed.stored_time.name)
    return KeySet(
        KeySet(changed_reports.select(feed.entity, stored_time).distinct()).among(
            taken.table
        )
    )


def keep_most_complete(
    reports: DataFrame, feed: Feed, tracks: Sequences | None = None
) -> DataFrame:
    """Deduplicate reports on their raw key, keeping the most complete row. Rows are never merged.

    Pass the `tracks` that later stages will scan to share a single shuffle with them.
    """
    order_by = most_complete_first(feed.prefer_present, feed.measures)
    if tracks:
        return tracks.first_of_equals(reports, [RAW_ENTITY], order_by)
    return top_per_key(reports, [feed.time, RAW_ENTITY], order_by).drop("place")


def raw_report_columns(feed: Feed) -> list[Column]:
    """Return the feed's columns with their raw values. Only usable before `validate`."""
    return [
        F.col(RAW_ENTITY if name == feed.entity else name).alias(name)
        for name in feed.columns
    ]


def exclude_known_rejects(
    reports: DataFrame, rejects: DataFrame, feed: Feed
) -> DataFrame:
    """Drop reports identical to a stored reject, and add each raw report as the struct `received`."""
    reports = reports.withColumn("received", F.struct(*raw_report_columns(feed)))
    return exclude_stored_keys(reports, [F.col("received")], rejects.select("received"))


def clean_measures(reports: DataFrame, feed: Feed) -> DataFrame:
    """Clean the measure columns in preparation for the validation rules."""
    return reports.withColumns(dict(feed.clean_measures))


def with_predecessor(reports: DataFrame, feed: Feed, tracks: Sequences) -> DataFrame:
    """Clean the measures and add the preceding report, valid or not, as `previous`."""
    return tracks.scan(
        clean_measures(reports, feed),
        ties=[] if RAW_ENTITY in tracks.order else [RAW_ENTITY],
        previous=Previous(feed.time, *feed.tracked),
    )


def validate(reports: DataFrame, feed: Feed, tracks: Sequences) -> DataFrame:
    """Apply the feed's rules, adding `dq_reason` and `rejected` and setting invalid fields to null.

    Predecessors come only from `reports`, so results can depend on batch boundaries.
    The `received` struct added by `exclude_known_rejects` is retained only for rejected rows.
    """
    if any(rule.needs_previous for rule in feed.rules):
        reports = with_predecessor(reports, feed, tracks)
    else:
        reports = clean_measures(reports, feed)
    validated = apply_rules(reports, feed.rules).drop("previous", RAW_ENTITY)
    if "received" in validated.columns and "received" not in feed.columns:
        return validated.withColumn(
            "received", F.when(F.col("rejected"), F.col("received"))
        )
    return validated


def get_latest_published(silver: DataFrame, feed: Feed) -> DataFrame:
    """Return each entity's latest row by event time, regardless of when it was published."""
    return latest_per_key(silver, [feed.entity], feed.stored_time.name)


def published_to_reports(published: DataFrame, feed: Feed) -> DataFrame:
    """Convert published rows back to the report schema."""
    reported_time = feed.stored_time.to_reported(feed.stored_time.name)
    return published.withColumn(feed.time, reported_time).select(*feed.columns)


def build_lookback(latest: DataFrame, feed: Feed) -> Lookup:
    """Build a lookup that joins each entity's latest published row to a batch as the struct `lookback`."""
    lookback_struct = F.struct(feed.time, *feed.tracked).alias("lookback")
    return Lookup(
        published_to_reports(latest, feed).select(feed.entity, lookback_struct),
        [feed.entity],
    )


def is_superseded_by_lookback(feed: Feed) -> Column:
    """Return whether a report has exactly the same time as its `lookback`, which takes precedence."""
    return holds(F.col("lookback")[feed.time] == F.col(feed.time))


def with_features(
    valid_reports: DataFrame,
    feed: Feed,
    tracks: Sequences,
    lookback: Lookup | None = None,
) -> DataFrame:
    """Add the feed's features, the `previous` report used to compute them, and the `displaced` flag.

    An entity's lookback row is ordered by time among the valid reports, so tracks continue across
    runs. No other published row is used as a predecessor, even for late-arriving reports.
    """
    rows = tracks.scan(
        valid_reports, previous=Previous(feed.time, *feed.tracked)
    ).withColumn("displaced", F.lit(False))
    if lookback:
        lookback_time = F.col("lookback")[feed.time]
        previous_time = F.col("previous")[feed.time]
        lookback_is_predecessor = (lookback_time < F.col(feed.time)) & ~holds(
            previous_time > lookback_time
        )
        previous = F.when(lookback_is_predecessor, F.col("lookback")).otherwise(
            F.col("previous")
        )
        rows = lookback.join(rows, "left").withColumns(
            {"previous": previous, "displaced": is_superseded_by_lookback(feed)}
        )
    return rows.withColumns(dict(feed.features))


def enrich(
    valid_reports: DataFrame,
    feed: Feed,
    tracks: Sequences,
    lookback: Lookup | None = None,
) -> DataFrame:
    """Apply `with_features` and drop reports superseded by their lookback row."""
    return with_features(valid_reports, feed, tracks, lookback).filter("NOT displaced")


def stored_times(feed: Feed) -> tuple[Column, Column]:
    """Return an enriched report's previous and current times in their stored format."""
    return feed.stored_time.from_reported(
        f"previous.{feed.time}"
    ), feed.stored_time.from_reported(feed.time)


def to_published_rows(enriched: DataFrame, feed: Feed) -> DataFrame:
    """Convert enriched reports to the published schema, keeping the earliest report per stored key."""
    previous_time, current_time = stored_times(feed)
    deduplicated = enriched.filter(~current_time.eqNullSafe(previous_time))
    return deduplicated.withColumn(feed.stored_time.name, current_time).select(
        *feed.published_columns
    )


def exclude_existing_keys(rows: DataFrame, taken: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows whose stored key is in `taken`. This catches duplicates that `filter_unpublished` missed."""
    return rows.join(taken, feed.stored_key, "left_anti")


def deduplicate_reports(reports: DataFrame, feed: Feed) -> tuple[DataFrame, Sequences]:
    """Return the deduplicated delta for a load into an empty target, and the tracks for scanning it."""
    reports = normalize_entity(reports.select(*feed.columns), feed)
    tracks = build_tracks(reports, feed)
    return keep_most_complete(reports, feed, tracks), tracks


def get_valid_reports(reports: DataFrame, feed: Feed) -> tuple[DataFrame, Sequences]:
    """Return the deduplicated reports that pass validation, and the tracks for scanning them."""
    delta, tracks = deduplicate_reports(reports, feed)
    return validate(delta, feed, tracks).filter("NOT rejected"), tracks


def dry_run(reports: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that a load into an empty target would publish."""
    valid_reports, tracks = get_valid_reports(reports, feed)
    return to_published_rows(enrich(valid_reports, feed, tracks), feed)
