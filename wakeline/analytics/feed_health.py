"""Data quality reports on a raw feed before it is loaded."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, fields
from itertools import batched

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.text import normalise_name, trim_name
from wakeline.functions.times import is_usable_time
from wakeline.functions.values import holds, nan_to_null
from wakeline.load import stages
from wakeline.load.vessels import (
    NUMERIC_COLUMNS,
    normalize_reports,
    position_rules,
    vessel_feed,
)
from wakeline.operators.joins import Lookup
from wakeline.operators.rules import (
    CODE_SEPARATOR,
    apply_rules,
    is_rejected,
    reason_codes,
)
from wakeline.operators.scans import Ordering
from wakeline.schemas import MEASURES, REPORT_COLUMNS, REPORT_KEY
from wakeline.settings import STANDARD_LIMITS, Limits
from wakeline.sources.scratch import checkpoint
from wakeline.sources.tables import create_literal_df

# Sentinel that sorts before every real batch number.
MIN_BATCH_NO = -(2**63)
PROFILES_PER_PASS = 500


def build_ship_scorecard(
    reports: DataFrame, limits: Limits = STANDARD_LIMITS
) -> DataFrame:
    """Summarize duplicates, rejects, rows with nulled fields and the top rejection reason per ship.

    Reports without a ship name are grouped under the empty string.
    """
    feed = vessel_feed(limits)
    deduplicated, tracks = stages.deduplicate_reports(reports, feed)
    validated = stages.validate(deduplicated, feed, tracks).withColumn(
        "codes", F.when(F.col("rejected"), reason_codes("dq_reason"))
    )
    codes = sorted(rule.code for rule in feed.rules if not rule.blanks)
    counts = F.array(*[F.count_if(F.array_contains("codes", code)) for code in codes])
    validation_stats = (
        validated.fillna({"ship_name": ""})
        .groupBy("ship_name")
        .agg(*_validation_count_columns(), counts.alias("hits"))
    )
    raw_counts = (
        normalize_reports(reports)
        .fillna({"ship_name": ""})
        .groupBy("ship_name")
        .count()
    )
    top_reason = F.element_at(
        F.lit(codes), F.expr("int(array_position(hits, array_max(hits)))")
    )
    return validation_stats.join(raw_counts, "ship_name").select(
        "ship_name",
        F.col("count").alias("raw_rows"),
        F.expr("count - rejected_rows - clean_rows").alias("surplus_rows"),
        "rejected_rows",
        "clean_rows",
        "blanked_rows",
        F.expr("rejected_rows / (rejected_rows + clean_rows)").alias("reject_rate"),
        F.when(F.col("rejected_rows") > 0, top_reason).alias("top_reason"),
    )


def compare_limits(
    reports: DataFrame,
    profiles: Iterable[tuple[str, Limits]],
    baseline: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Count the rows each limits profile would reject or null fields in, and compare with `baseline`.

    A report's predecessor does not depend on the limits, so each chunk of profiles is evaluated in one pass.
    """
    feed = vessel_feed(baseline)
    deduplicated, tracks = stages.deduplicate_reports(reports, feed)
    flagged = stages.with_predecessor(deduplicated, feed, tracks).withColumn(
        "was_rejected", is_rejected(feed.rules)
    )
    chunks = batched(profiles, PROFILES_PER_PASS)
    results = _evaluate_profiles(flagged, next(chunks, ()))
    for chunk in chunks:
        results = checkpoint(results).union(_evaluate_profiles(flagged, chunk))
    return results


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Return duplicate keys whose rows differ, listing the measures with conflicting non-null values."""
    keyed = raw.withColumns(
        {name: nan_to_null(name) for name in NUMERIC_COLUMNS}
    ).dropna(subset=REPORT_KEY)
    # Duplicate keys are rare and can be found without shuffling the measure columns.
    duplicate_keys = Lookup(
        keyed.groupBy(*REPORT_KEY).count().filter("count > 1").drop("count"), REPORT_KEY
    )
    versions = (
        keyed.join(duplicate_keys.hinted, list(REPORT_KEY), "left_semi")
        .groupBy(*REPORT_COLUMNS)
        .count()
    )
    conflicting_measures = [
        F.when(F.min(name) != F.max(name), name) for name in MEASURES
    ]
    return (
        versions.groupBy(*REPORT_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.concat_ws(CODE_SEPARATOR, *conflicting_measures).alias("conflicting"),
        )
        .filter("n_versions > 1")
    )


def find_spelling_variants(raw: DataFrame) -> DataFrame:
    """Return ship names that share a normalized form, with the most frequent spelling in each group."""
    spellings = checkpoint(
        raw.groupBy(trim_name("ship_name").alias("ship_name"))
        .agg(F.count("*").alias("n_rows"))
        .filter("ship_name <> ''")
        .withColumn("folded_name", normalise_name("ship_name"))
    )
    most_frequent = F.min(F.struct((-F.col("n_rows")).alias("rarity"), "ship_name"))[
        "ship_name"
    ]
    variant_groups = (
        spellings.groupBy("folded_name")
        .agg(F.count("*").alias("n_spellings"), most_frequent.alias("preferred_name"))
        .filter("n_spellings > 1")
    )
    variants = spellings.join(variant_groups, "folded_name")
    return variants.select("ship_name", "folded_name", "n_rows", "preferred_name")


def count_arrivals_by_type(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Count rows per `batch_no` and arrival type: unusable, repeat, correction, new ship, late or fresh.

    Each row is compared with `history` and all lower-numbered batches, never with its own batch.
    """
    existing = history.select(*REPORT_COLUMNS, F.lit(MIN_BATCH_NO).alias("batch_no"))
    incoming = updates.select(*existing.columns)
    incoming_times = Lookup(incoming.select("time").distinct(), ["time"])
    matching_history = existing.join(incoming_times.hinted, "time", "left_semi")
    distinct_rows = _with_duplicate_history(incoming.unionByName(matching_history))
    arrival_type = (
        F.when(F.col("is_repeat"), "repeat")
        .when(F.col("first_batch") < F.col("batch_no"), "correction")
        .when(F.isnull("newest_before"), "new_ship")
        .when(F.col("newest_before") > F.col("time"), "late")
        .otherwise("fresh")
    )
    classified = (
        _build_watermark_lookup(incoming.union(existing))
        .join(distinct_rows)
        .withColumn("kind", arrival_type)
    )
    unusable = normalize_reports(incoming).filter(~_has_valid_key())
    return (
        classified.select("batch_no", "kind", "ship_name", "count")
        .union(unusable.selectExpr("batch_no", "'unusable'", "ship_name", "1L"))
        .groupBy(F.col("batch_no").cast("int").alias("batch_no"), "kind")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct(F.nullif("ship_name", F.lit(""))).alias("n_ships"),
        )
    )


def _with_duplicate_history(batches: DataFrame) -> DataFrame:
    """Return each distinct incoming row with its `count`, an `is_repeat` flag and its key's `first_batch`."""
    row_counts = (
        normalize_reports(batches)
        .filter(_has_valid_key())
        .groupBy(*REPORT_COLUMNS, "batch_no")
        .count()
    )
    is_repeat = F.count("*").over(_earlier_batches_window(*REPORT_COLUMNS)) > 0
    flagged = checkpoint(row_counts.withColumn("is_repeat", is_repeat).drop(*MEASURES))
    first_seen = flagged.groupBy(*REPORT_KEY).agg(
        F.min("batch_no").alias("first_batch")
    )
    return flagged.filter(F.col("batch_no") != MIN_BATCH_NO).join(
        first_seen, list(REPORT_KEY)
    )


def _build_watermark_lookup(batches: DataFrame) -> Lookup:
    """Build a lookup by ship and batch of `newest_before`, the maximum event time in earlier batches."""
    batch_max_times = (
        batches.filter(is_usable_time("time"))
        .groupBy(trim_name("ship_name").alias("ship_name"), "batch_no")
        .agg(F.max("time").alias("newest"))
    )
    watermark = F.max("newest").over(_earlier_batches_window("ship_name"))
    return Lookup(
        batch_max_times.withColumn("newest_before", watermark),
        ["ship_name", "batch_no"],
    )


def _earlier_batches_window(*keys: str) -> WindowSpec:
    """Return a window over earlier batches. Expects one row per key and batch, which keeps partitions small."""
    return Ordering(keys, ["batch_no"]).so_far(include_current=False)


def _has_valid_key() -> Column:
    return holds((F.col("ship_name") != "") & is_usable_time("time"))


def _validation_count_columns() -> list[Column]:
    return [
        F.count_if(~F.col("rejected")).alias("clean_rows"),
        F.count_if("rejected").alias("rejected_rows"),
        F.count_if(F.expr("NOT rejected AND (sog IS NULL OR cog IS NULL)")).alias(
            "blanked_rows"
        ),
    ]


def _evaluate_profiles(
    reports: DataFrame, profiles: Sequence[tuple[str, Limits]]
) -> DataFrame:
    limit_names = [field.name for field in fields(Limits)]
    profiles_json = json.dumps(
        [{"profile_name": name, **asdict(limits)} for name, limits in profiles]
    )
    profile_schema = ", ".join(
        ["profile_name STRING", *[f"{name} DOUBLE" for name in limit_names]]
    )
    exploded = reports.select(
        "*",
        F.inline(F.from_json(F.lit(profiles_json), f"ARRAY<STRUCT<{profile_schema}>>")),
    )
    results = (
        apply_rules(exploded, position_rules(Limits(*map(F.col, limit_names))))
        .groupBy("profile_name")
        .agg(
            *_validation_count_columns(),
            F.count_if(F.expr("rejected AND NOT was_rejected")).alias("newly_rejected"),
            F.count_if(F.expr("was_rejected AND NOT rejected")).alias("newly_clean"),
        )
    )
    profile_names = create_literal_df(
        reports.sparkSession, [(name,) for name, _ in profiles], "profile_name STRING"
    )
    return profile_names.join(results, "profile_name", "left").fillna(0)
