"""Profiling and outlier detection for numeric columns, computed on full tables without sampling."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import epoch_seconds
from wakeline.functions.values import any_true, finite_or_null, holds, stack_columns
from wakeline.operators.joins import Lookup
from wakeline.operators.quantiles import (
    FENCE_REACH,
    QUARTILES,
    column_quantiles,
    exact_quantiles,
    tukey_fences,
    pivot_by_feature,
)
from wakeline.operators.scans import Previous, RunningSum
from wakeline.operators.sequences import Sequences, scan_derived
from wakeline.operators.sketches import approximate_quantiles
from wakeline.session import run_concurrently
from wakeline.sources.scratch import checkpoint_with_metrics, materialize
from wakeline.sources.tables import ROW_INDEX, create_literal_df


def describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each column of each table.

    Columns must be numeric or timestamps, which are converted to epoch seconds. Non-finite values
    are ignored.
    """
    spark = next(iter(tables.values())).sparkSession
    jobs = [
        partial(_describe_columns, _as_finite_numbers(df), name)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))


def compute_approx_percentiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles of each feature's finite values in one pass, within `rank_error`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        approximate_quantiles(
            _as_finite_numbers(df.select(*features)),
            [],
            features,
            probabilities,
            rank_error,
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct"))
        .selectExpr(
            "feature AS column_name", "pct", "n_values", "estimates[at] AS estimate"
        )
    )


def compute_approx_fences(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], rank_error: float
) -> DataFrame:
    """Estimate Tukey fences per group and feature in one pass, using mergeable quantile sketches."""
    lower, upper = tukey_fences()
    return (
        approximate_quantiles(df, keys, features, list(QUARTILES.values()), rank_error)
        .selectExpr(
            *keys, "feature", "n_values", "estimates[0] AS q1", "estimates[1] AS q3"
        )
        .filter("n_values > 0")
        .withColumns({"lower_fence": lower, "upper_fence": upper})
    )


def box_plots(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of each feature's finite values per group."""

    def aggregate_fence_stats(name: str) -> Column:
        is_inlier = F.col(name).between(
            *tukey_fences(f"{name}_stats.q1", f"{name}_stats.q3")
        )
        inlier_value = F.when(is_inlier, F.col(name))
        inlier_range = F.min(inlier_value).alias("low"), F.max(inlier_value).alias(
            "high"
        )
        return F.struct(
            *inlier_range, F.count_if(~is_inlier).alias("n_outliers")
        ).alias(name)

    def build_box_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            f"{name}_stats.*",
            F.least(f"{name}.low", f"{name}_stats.q1").alias("whisker_low"),
            F.greatest(f"{name}.high", f"{name}_stats.q3").alias("whisker_high"),
            F.col(f"{name}.n_outliers").alias("n_outliers"),
        )

    finite_values = df.select(
        *keys, *[finite_or_null(name).alias(name) for name in features]
    )
    quartiles = _build_quantile_lookup(
        finite_values, keys, features, {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    fence_stats = (
        quartiles.join(finite_values)
        .groupBy(*keys)
        .agg(*map(aggregate_fence_stats, features))
    )
    box_stats = quartiles.join(fence_stats).select(
        *keys, F.inline(F.array(*map(build_box_stats, features)))
    )
    return box_stats.filter("n_values > 0")


def find_outlier_values(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    iqr_multiplier: float = FENCE_REACH,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return one row per input row and feature whose value is outside its group's Tukey fences.

    `tolerance` prevents floating-point error from flagging a value that lies exactly on a fence.
    """

    def classify_value(name: str) -> Column:
        value, (lower, upper) = F.col(name), tukey_fences(
            f"{name}_stats.q1", f"{name}_stats.q3", iqr_multiplier
        )
        side = F.when(value < lower - tolerance, "low").when(
            value > upper + tolerance, "high"
        )
        return F.struct(
            value.alias("feature_value"),
            side.alias("side"),
            f"{name}_stats.q1",
            f"{name}_stats.q3",
        ).alias(name)

    passthrough_cols = [name for name in df.columns if name not in features]
    return (
        _build_quantile_lookup(df, keys, features, QUARTILES)
        .join(df)
        .select(*passthrough_cols, *map(classify_value, features))
        .select(*passthrough_cols, stack_columns(features, "feature", "verdict"))
        .select(*passthrough_cols, "feature", "verdict.*")
        .filter("side IS NOT NULL")
    )


def with_consecutive_diffs(
    df: DataFrame, keys: Sequence[str], time_col: str, features: Sequence[str]
) -> DataFrame:
    """Add `<feature>_diff`, `<feature>_diff_abs` and `time_diff_sec` relative to the previous row.

    Non-finite values are treated as null. Ties in time are broken by the feature values.
    """
    numeric_cols = [time_col, *features]
    df = df.withColumns({name: finite_or_null(name) for name in numeric_cols})
    order_by = numeric_cols + ([ROW_INDEX] if ROW_INDEX in df.columns else [])
    with_previous = Sequences(df, keys, order_by).scan(
        df, previous=Previous(*numeric_cols)
    )
    diffs = {name: F.col(name) - F.col("previous")[name] for name in numeric_cols}
    return with_previous.select(
        *keys,
        *numeric_cols,
        *[diffs[name].alias(f"{name}_diff") for name in features],
        *[F.abs(diffs[name]).alias(f"{name}_diff_abs") for name in features],
        diffs[time_col].alias("time_diff_sec"),
    )


def detect_step_anomalies(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    features: Sequence[str],
    iqr_multiplier: float = FENCE_REACH,
    checked_features: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows whose feature or time diff from the previous row is an outlier within their group.

    If `checked_features` is given, the other features are not checked for outliers, but they still
    break ties in time and their diffs are included in the output.
    """

    def is_outlier(name: str) -> Column:
        return holds(
            ~F.col(name).between(
                *tukey_fences(f"{name}_stats.q1", f"{name}_stats.q3", iqr_multiplier)
            )
        )

    abs_diffs = {
        f"{name}_diff_abs": F.abs(f"{name}_diff")
        for name in checked_features or features
    }
    diffs = materialize(
        with_consecutive_diffs(df, keys, time_col, features).drop(*abs_diffs)
    )
    with_abs_diffs = diffs.withColumns(abs_diffs)
    checked_cols = [*abs_diffs, "time_diff_sec"]
    flags = {f"{name}_odd": is_outlier(name) for name in checked_cols}
    flagged = (
        _build_quantile_lookup(with_abs_diffs, keys, checked_cols, QUARTILES)
        .join(with_abs_diffs)
        .withColumns(flags)
    )
    return flagged.filter(any_true(flags)).select(*diffs.columns, *flags)


def compute_distribution_drift(
    baseline: DataFrame, batches: DataFrame, batch_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each batch from the baseline, per feature.

    The maximum difference between two empirical CDFs occurs just before or just after a step of
    either one. The baseline CDF is therefore computed once and evaluated on both sides of each
    batch value, which avoids replicating the baseline for every batch.
    """

    def value_counts(df: DataFrame, *keys: str) -> DataFrame:
        finite_values = df.select(
            *keys, *[finite_or_null(name).alias(name) for name in features]
        )
        unpivoted = finite_values.unpivot(list(keys), features, "feature", "value")
        return unpivoted.groupBy("value", "feature", *keys).agg(F.count("*").alias("n"))

    before_and_after = F.expr("inline(array((0 AS side, 0L AS n), (2 AS side, n)))")
    eval_points = value_counts(batches, batch_col).select(
        "value", "feature", batch_col, before_and_after
    )
    baseline_counts = value_counts(baseline).withColumn("side", F.lit(1))
    combined = eval_points.unionByName(baseline_counts, allowMissingColumns=True)
    finite_count = F.when(F.isnotnull("value"), F.col("n"))
    baseline_cumulative = scan_derived(
        combined,
        ["feature"],
        "value",
        ["side"],
        feed=RunningSum(F.when(F.col("side") == 1, finite_count)),
    )
    baseline_cumulative = baseline_cumulative.filter("side <> 1").select(
        *eval_points.columns, "feed"
    )
    cumulative_counts = scan_derived(
        baseline_cumulative,
        ["feature", batch_col],
        "value",
        ["side"],
        own=RunningSum(finite_count),
    )

    sample_sizes = _count_finite_values(batches, features, batch_col).join(
        _count_finite_values(baseline, features).selectExpr(
            "feature", "n_finite AS n_feed"
        ),
        "feature",
    )
    sample_sizes = sample_sizes.selectExpr(
        batch_col,
        "feature",
        "n_feed",
        "n_finite AS n_batch",
        "1 - n_finite / n_rows AS missing_share",
    )
    cdf_diff = F.abs(F.try_divide("own", "n_batch") - F.try_divide("feed", "n_feed"))
    return (
        Lookup(sample_sizes, [batch_col, "feature"])
        .join(cumulative_counts)
        .groupBy(*sample_sizes.columns)
        .agg(F.max(cdf_diff).alias("drift"))
        .select(batch_col, "feature", "n_feed", "n_batch", "drift", "missing_share")
    )


def _count_finite_values(
    df: DataFrame, features: Sequence[str], *keys: str
) -> DataFrame:
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *[F.count(finite_or_null(name)).alias(name) for name in features],
    )
    return counts.unpivot([*keys, "n_rows"], features, "feature", "n_finite")


def _as_finite_numbers(df: DataFrame) -> DataFrame:
    def to_numeric(name: str, dtype: str) -> Column:
        return epoch_seconds(name) if dtype == "timestamp_ntz" else finite_or_null(name)

    return df.select(
        *[to_numeric(name, dtype).alias(name) for name, dtype in df.dtypes]
    )


def _describe_columns(numbers: DataFrame, table: str) -> DataFrame:
    """Return one row of summary statistics per column, including columns with no values."""
    # Grouping by column keeps the generated code small enough to compile, regardless of table width.
    column_stats, metrics = checkpoint_with_metrics(
        numbers.select(
            F.posexplode(F.array(*numbers.columns)).alias("column_no", "value")
        )
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        ),
        n_rows=F.max("n_rows"),
    )
    probabilities = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    quartiles = column_quantiles(numbers, metrics["n_rows"] or 0, probabilities).drop(
        "n_values"
    )
    return (
        create_literal_df(
            numbers.sparkSession,
            list(enumerate(numbers.columns)),
            "column_no INT, feature STRING",
        )
        .join(F.broadcast(column_stats), "column_no", "left")
        .join(F.broadcast(quartiles), "feature", "left")
        .select(
            F.lit(table).alias("table_name"),
            F.col("feature").alias("column_name"),
            F.zeroifnull("n_values").alias("n_values"),
            *["mean_value", "std_value", "min_value", *probabilities, "max_value"],
        )
    )


def _build_quantile_lookup(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    probabilities: Mapping[str, float],
) -> Lookup:
    return Lookup(
        pivot_by_feature(
            exact_quantiles(df, keys, features, probabilities), keys, features
        ),
        keys,
    )
