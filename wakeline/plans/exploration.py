"""Exploratory analysis jobs: previews, samples, distributions and outliers.

When given a `target`, a job reads the published and quarantined rows from the load target at that
location instead of from the data directory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics import profiling, review
from wakeline.load.vessels import NUMERIC_COLUMNS
from wakeline.operators.joins import Lookup
from wakeline.operators.quantiles import FENCE_REACH
from wakeline.operators.sampling import sample_exactly
from wakeline.plans.inputs import (
    FEED,
    PUBLISHED,
    QUARANTINE,
    UPDATES,
    read_both_feeds,
    fixes,
    rejects,
)
from wakeline.schemas import FIX_KEY, MEASURES, MOTION, REPORT_COLUMNS
from wakeline.session import run_concurrently
from wakeline.settings import SettingsError
from wakeline.sources.export import export_sorted
from wakeline.sources.scratch import materialize, create_scratch_folder
from wakeline.sources.tables import ROW_INDEX, read_table, with_row_index

FEED_AND_SHIP = ["table_name", "ship_name"]
SPEED_AND_MOTION = ["sog", *MOTION]


def latest_rows(
    spark: SparkSession, data_dir: str, n: int = 10, target: str | None = None
) -> DataFrame:
    """Return the latest `n` rows from each raw feed, the published table and the quarantine table."""
    return review.newest_rows(_read_all_tables(spark, data_dir, target), n)


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 50_000, target: str | None = None
) -> DataFrame:
    """Uniformly sample up to `size` rows from each of the raw, published and quarantine tables."""
    tables = _read_all_tables(spark, data_dir, target).items()
    return reduce(
        DataFrame.union,
        [sample_exactly(review.to_preview_schema(*table), size) for table in tables],
    )


def filter_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw feed to ships on the watchlist. Names must match exactly."""
    watchlist_df = read_table(spark, data_dir, "watched_ships")
    return _cast_measures_to_double(read_table(spark, data_dir, FEED)).join(
        watchlist_df, "ship_name", "left_semi"
    )


def track_order(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the raw feed sorted by ship and time, and return it with global and per-ship row numbers."""
    indexed_df = _cast_measures_to_double(
        with_row_index(read_table(spark, data_dir, FEED))
    )
    location = location or f"{create_scratch_folder(spark, 'export')}/tracks"
    exported_df = export_sorted(
        indexed_df, [*REPORT_COLUMNS, ROW_INDEX], REPORT_COLUMNS, location
    )
    ship_offsets = Lookup(
        exported_df.groupBy("ship_name").agg(F.min("row_no").alias("start")),
        ["ship_name"],
    )
    return ship_offsets.join(exported_df).selectExpr(
        "row_no", "row_no - start + 1 AS ship_seq", *REPORT_COLUMNS
    )


def describe_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Profile every numeric and time column in both raw feeds and the published table."""
    tables = {
        name: read_table(spark, data_dir, name).select(*NUMERIC_COLUMNS)
        for name in (FEED, UPDATES)
    }
    return profiling.describe(
        {**tables, PUBLISHED: fixes(spark, target or data_dir).drop("ship_name")}
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each raw numeric column in a single pass, to help choose validation limits."""
    percentiles = [1, 5, 25, 50, 75, 95, 99]
    raw_df = read_table(spark, data_dir, FEED)
    return profiling.compute_approx_percentiles(
        raw_df, NUMERIC_COLUMNS, percentiles, rank_error=0.001
    )


def boxplot_stats(
    spark: SparkSession,
    data_dir: str,
    ships: Sequence[str] | None = None,
    features: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute box plot statistics per feed, ship and feature, optionally restricted to `ships`."""
    return profiling.box_plots(
        _read_ship_reports(spark, data_dir, ships),
        FEED_AND_SHIP,
        _resolve_measures(features),
    )


def feature_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the differences in time and every measure between consecutive raw rows, per feed and ship."""
    return profiling.with_consecutive_diffs(
        _read_ship_reports(spark, data_dir), FEED_AND_SHIP, "time", MEASURES
    )


def iqr_anomalies(
    spark: SparkSession,
    data_dir: str,
    ships: Sequence[str] | None = None,
    features: Sequence[str] = MEASURES,
    k: float = FENCE_REACH,
) -> DataFrame:
    """Return raw rows whose change in a feature or in time is over `k` IQRs outside their ship's quartiles."""
    reports_df = _read_ship_reports(spark, data_dir, ships)
    return profiling.detect_step_anomalies(
        reports_df, FEED_AND_SHIP, "time", MEASURES, k, _resolve_measures(features)
    )


def watchlist_exploration(
    spark: SparkSession,
    data_dir: str,
    ships: Sequence[str] | None = None,
    features: Sequence[str] = ("sog", "cog"),
    k: float = 3.0,
    location: str | None = None,
) -> DataFrame:
    """Compute box plot statistics and anomaly counts for `ships`, which defaults to the watchlist.

    The statistics and the flagged reports are written under `location` as `box_plots` and `odd_reports`.
    """
    features, location = _resolve_measures(features), location or create_scratch_folder(
        spark, "report"
    )
    reports_df = _read_ship_reports(spark, data_dir, ships)
    if ships is None:
        watchlist_df = read_table(spark, data_dir, "watched_ships").distinct()
        reports_df = Lookup(watchlist_df, ["ship_name"]).join(reports_df, "left_semi")
    boxplots_df, anomalies_df = run_concurrently(
        spark,
        lambda: materialize(
            profiling.box_plots(reports_df, FEED_AND_SHIP, features),
            f"{location}/box_plots",
        ),
        lambda: materialize(
            profiling.detect_step_anomalies(
                reports_df, FEED_AND_SHIP, "time", MEASURES, k, features
            ),
            f"{location}/odd_reports",
        ),
    )
    ship_counts_df = anomalies_df.groupBy(*FEED_AND_SHIP).agg(
        *[F.count_if(f"{name}_diff_abs_odd").alias(name) for name in features],
        F.count_if("time_diff_sec_odd").alias("n_odd_gaps"),
        F.count("*").alias("n_odd_rows"),
    )
    counts_df = ship_counts_df.unpivot(
        [*FEED_AND_SHIP, "n_odd_gaps", "n_odd_rows"], features, "feature", "n_odd_steps"
    )
    count_columns = [
        F.zeroifnull(name).alias(name)
        for name in ("n_odd_steps", "n_odd_gaps", "n_odd_rows")
    ]
    return boxplots_df.join(counts_df, [*FEED_AND_SHIP, "feature"], "left").select(
        *boxplots_df.columns, *count_columns
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published speed, turn, acceleration and distance values outside their ship's IQR fences."""
    motion_df = fixes(spark, data_dir).select(*FIX_KEY, *SPEED_AND_MOTION)
    return profiling.find_outlier_values(motion_df, ["ship_name"], SPEED_AND_MOTION)


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ship's IQR fences for the speed and motion columns from approximate quartiles."""
    published_df = fixes(spark, data_dir)
    return profiling.compute_approx_fences(
        published_df, ["ship_name"], SPEED_AND_MOTION, rank_error=0.005
    )


def _read_ship_reports(
    spark: SparkSession, data_dir: str, ships: Sequence[str] | None = None
) -> DataFrame:
    name = F.col("ship_name")
    return read_both_feeds(spark, data_dir).filter(
        name.isNotNull() if ships is None else name.isin(_distinct_names(ships))
    )


def _cast_measures_to_double(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.col(name).cast("double") for name in MEASURES})


def _distinct_names(names: Sequence[str]) -> list[str]:
    """Deduplicate names, preserving order. A string is treated as a single name."""
    return [names] if isinstance(names, str) else list(dict.fromkeys(names))


def _resolve_measures(features: Sequence[str]) -> list[str]:
    selected = _distinct_names(features)
    if not selected or not set(selected) <= set(MEASURES):
        raise SettingsError(
            f"Choose one or more features from {', '.join(MEASURES)}, not {selected}"
        )
    return selected


def _read_all_tables(
    spark: SparkSession, data_dir: str, target: str | None
) -> dict[str, DataFrame]:
    raw_tables = {name: read_table(spark, data_dir, name) for name in (FEED, UPDATES)}
    return raw_tables | {
        PUBLISHED: fixes(spark, target or data_dir),
        QUARANTINE: rejects(spark, target or data_dir),
    }
