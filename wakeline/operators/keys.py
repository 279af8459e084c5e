"""Rank, deduplicate and validate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.values import any_true
from wakeline.sources.scratch import checkpoint_with_metrics


class KeyViolationError(ValueError):
    """Raised when a batch violates key constraints. `violations` holds one row per offending key."""

    def __init__(self, violations: DataFrame):
        super().__init__("The batch has null, repeated or already published keys.")
        self.violations = violations


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only `n` rows per
    task. Sorting is fastest if `keys` starts with the highest-cardinality column.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def most_complete_first(
    prefer_non_null: Sequence[str], tiebreakers: Sequence[str]
) -> list[Column]:
    """Build a sort order that ranks duplicates by completeness, independent of arrival order.

    A non-null value in an earlier column of `prefer_non_null` takes precedence over all later columns.
    Equally complete duplicates are sorted by `tiebreakers`, ascending.
    """
    return [*map(F.isnull, prefer_non_null), *map(F.asc_nulls_last, tiebreakers)]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_column: Column | str
) -> DataFrame:
    """Return the latest row per key by `time_column`, which must be unique within each key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        *[F.max_by(name, time_column).alias(name) for name in value_columns]
    )
    return latest.select(*df.columns)


def exclude_stored_keys(
    df: DataFrame, keys: Sequence[Column], stored_keys: DataFrame
) -> DataFrame:
    """Anti-join `df` against `stored_keys` on `keys`. Null keys never match."""
    stored = stored_keys.toDF(*[f"_stored_{name}" for name in stored_keys.columns])
    conditions = [
        key == F.col(name) for key, name in zip(keys, stored.columns, strict=True)
    ]
    return df.join(stored, conditions, "left_anti")


def find_key_violations(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the null, duplicate or already stored keys in `batch`, with their `violation` and `n_rows`."""
    incoming = batch.select(*keys, F.lit(False).alias("is_stored"))
    existing = stored.select(*keys, F.lit(True).alias("is_stored"))
    violation = (
        F.when(any_true(map(F.isnull, keys)), "null_key")
        .when(F.col("published"), "already_published")
        .when(F.col("n_rows") > 1, "repeated_key")
    )
    return (
        incoming.union(existing)
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("is_stored")).alias("n_rows"),
            F.max("is_stored").alias("published"),
        )
        .select(*keys, violation.alias("violation"), "n_rows")
        .filter("n_rows > 0 AND violation IS NOT NULL")
    )


def require_new_unique_keys(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> None:
    """Raise KeyViolationError unless every key in `batch` is non-null, unique and absent from `stored`."""
    violations, metrics = checkpoint_with_metrics(
        find_key_violations(batch, stored, keys), n_keys=F.count("*")
    )
    if metrics["n_keys"]:
        raise KeyViolationError(violations)
