"""Curriculum data mixing: build a training order whose source proportions change over time.

A source's *schedule* is an array of weights at equally spaced knots from the start of training
(position 0) to its end (position 1), linearly interpolated. The schedule's integral determines the
source's target word count, and the integral up to a position gives the share of that target consumed
by then. A source's documents are concatenated in a seeded order, over multiple epochs if needed, and
each is drawn at the position where cumulative consumption reaches its midpoint.

The required running totals are computed within hash-range buckets of each source's order, so a skewed
source that holds most of the corpus is distributed across all tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.values import holds, sum_or_zero
from wakeline.llm.batches import make_text_udf, to_utf8_bytes
from wakeline.llm.columns import indices, let, pack_row, unpack_rows
from wakeline.operators.joins import Lookup
from wakeline.operators.scans import RunningSum
from wakeline.operators.sequences import scan_derived
from wakeline.session import get_shuffle_partitions
from wakeline.sources.scratch import materialize

MAX_EPOCHS = 3
SLICES_PER_PARTITION = 4

Schedules = DataFrame | Callable[[DataFrame], DataFrame]


def rotating_schedules(schedules: Sequence[Sequence[float]]) -> Schedules:
    """Assign schedules round-robin to the sources present, sorted by code point with nulls last."""

    def assign_schedules(sources_df: DataFrame) -> DataFrame:
        ranked_df = scan_derived(
            sources_df.withColumn("all", F.lit(0)),
            ["all"],
            "source",
            rank=RunningSum(F.lit(1)),
        )
        idx = ((F.col("rank") - 1) % len(schedules)).cast("int")
        return ranked_df.select(
            "source",
            F.lit([list(map(float, s)) for s in schedules])[idx].alias("schedule"),
        )

    return assign_schedules


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keep: Sequence[str] | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Plan how many times, and at which training positions, each document is sampled.

    `schedules` is a DataFrame with one `schedule` per `source`, or a function that builds one from the
    sources present. The budget, `budget_share` of the total word count, is allocated to sources by mean
    weight. Each source is capped at `max_epochs` times its word count; the excess is redistributed by weight.

    Returns the columns in `keep` (default: all) plus each document's `size` in words, its source's
    `source_size` and `target`, the number of words `taken` from it, and its `draws`: the `epoch`, `words`
    and `position` of each use. Only a source's final draw may be truncated, so that the source meets
    its target to the nearest word.

    Null or blank texts have size 0 and are never drawn; long texts are counted in full. A null source is
    treated as a regular source. Sources without a schedule get no budget, and null or negative weights
    count as 0. Ids only seed the order and may be null or duplicated; duplicate rows are separate documents,
    drawn consecutively. Empty input gives empty output. Output columns overwrite columns of the same name.
    """
    # Splitting bytes in Python is several times faster than counting Java regex matches.
    word_count = make_text_udf(
        lambda texts: [len(doc.split()) for doc in to_utf8_bytes(texts)], "long"
    )(text)
    sort_key = F.xxhash64(F.lit(seed), id_column, text)
    bucket_bits = (
        SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    bucket = F.shiftright(sort_key, 64 - bucket_bits)
    # A single key, non-null even for a null source, lets the join and the running total share one shuffle.
    partition_key = F.concat_ws(":", bucket, source)
    sized_df = docs.select(
        pack_row(keep), source, bucket, partition_key, sort_key, word_count
    )
    sized_df = sized_df.toDF("row", "source", "slice", "part", "lot", "size")

    buckets_df = materialize(
        sized_df.groupBy("source", "slice", "part").agg(F.sum("size").alias("size"))
    )
    targets_df = _compute_source_targets(
        buckets_df, schedules, budget_share, max_epochs
    )
    bucket_offset = _exclusive_running_total(
        Window.partitionBy("source").orderBy("slice")
    )
    offsets_df = Lookup(targets_df, ["source"]).join(
        buckets_df.select("part", "source", bucket_offset.alias("before"))
    )
    doc_offsets_df = sized_df.join(offsets_df, "part").withColumn(
        "before",
        F.col("before")
        + _exclusive_running_total(Window.partitionBy("part").orderBy("lot")),
    )
    plan_df = doc_offsets_df.withColumn("draws", _draws(max_epochs)).withColumn(
        "taken",
        F.aggregate("draws", F.lit(0).cast("long"), lambda acc, draw: acc + draw.words),
    )
    return unpack_rows(
        plan_df,
        {name: name for name in ("size", "source_size", "target", "taken", "draws")},
    )


def training_order(plan_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Explode a `plan_curriculum` result into one row per draw, with its `epoch`, `words` and `position`.

    Rows are range-sorted by position, with ties broken by id.
    """
    draws_df = plan_df.select(pack_row(), F.inline("draws"))
    unpacked_df = unpack_rows(
        draws_df, {name: name for name in ("epoch", "words", "position")}
    ).drop("draws")
    return unpacked_df.orderBy("position", id_column, "epoch")


def _exclusive_running_total(window: WindowSpec) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        "size"
    )


def _compute_source_targets(
    df: DataFrame, schedules: Schedules, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each `source` with its `source_size`, `target`, `schedule` and cumulative schedule `integral`."""
    sources_df = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    schedules_df = (
        schedules
        if isinstance(schedules, DataFrame)
        else schedules(sources_df.select("source"))
    )
    weights = F.transform(
        F.col("schedule").cast("array<double>"),
        lambda weight: F.greatest(weight, F.lit(0.0)),
    )
    constant_schedule = F.array_repeat(F.zeroifnull(F.get(weights, 0)), 2)
    weighted_df = materialize(
        sources_df.join(
            schedules_df.selectExpr("source AS named", "schedule"),
            F.expr("source <=> named"),
            "left",
        )
        .groupBy("source", "source_size")
        .agg(
            F.max(
                F.when(F.size(weights) > 1, weights).otherwise(constant_schedule)
            ).alias("schedule")
        )
        .withColumn("integral", _integral(F.col("schedule")))
    )
    weight = F.element_at("integral", -1)
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = _solve_water_filling(
        weighted_df, weight, cap, F.col("source_size") * budget_share
    )
    return weighted_df.withColumn("target", F.least(cap, weight * words_per_weight))


def _solve_water_filling(
    sources_df: DataFrame, weight: Column, cap: Column, budget: Column
) -> float:
    """Solve for the words per unit of weight that exhaust the budget, with each source limited to its `cap`."""
    level = 0.0
    while True:
        is_capped = holds(weight * level >= cap)
        remaining_budget, uncapped_weight = sources_df.agg(
            sum_or_zero(budget - F.when(is_capped, cap).otherwise(0)),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level * (
            1 + 1e-12
        ):
            return level
        level = remaining_budget / uncapped_weight


def _integral(schedule: Column) -> Column:
    """Compute the schedule's cumulative integral at each knot using the trapezoidal rule."""
    n_segments = F.size(schedule) - 1

    def append_area(areas: Column, i: Column) -> Column:
        return F.array_append(
            areas, areas[i] + (schedule[i] + schedule[i + 1]) / 2 / n_segments
        )

    return F.aggregate(indices(n_segments), F.array(F.lit(0.0)), append_area)


def _inverse_integral(area: Column) -> Column:
    """Return the training position at which the integral of the row's schedule reaches a positive `area`."""
    schedule = F.col("schedule")
    integral = F.col("integral")
    n_segments = F.size("schedule") - 1

    def solve_in_segment(segment: Column) -> Column:
        residual = (area - integral[segment]) * n_segments
        intercept = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        # Solve intercept * t + slope * t^2 / 2 = residual, in a form that stays valid when the slope is zero.
        sqrt_discriminant = F.sqrt(
            F.greatest(intercept * intercept + 2 * slope * residual, F.lit(0.0))
        )
        return (segment + 2 * residual / (intercept + sqrt_discriminant)) / n_segments

    return let(
        F.size(F.filter(integral, lambda cumulative_area: cumulative_area < area)) - 1,
        solve_in_segment,
    )


def _draws(max_epochs: int) -> Column:
    """Build a document's array of draws from `before`, its word offset within each epoch of its source."""
    target_words = F.round("target").cast("long")

    def build_draw(start: Column, epoch: Column) -> Column:
        words = F.least("size", target_words - start)
        position = let(
            (start + words / 2) / target_words * F.element_at("integral", -1),
            _inverse_integral,
        )
        return F.struct(
            epoch.alias("epoch"), words.alias("words"), position.alias("position")
        )

    starts = F.transform(
        indices(F.lit(max_epochs)),
        lambda epoch: epoch * F.col("source_size") + F.col("before"),
    )
    return F.transform(
        F.filter(starts, lambda start: (start < target_words) & (F.col("size") > 0)),
        build_draw,
    )
