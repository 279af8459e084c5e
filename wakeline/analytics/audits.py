"""Data quality audits and row count reconciliation for target tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import sum_or_zero


def count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row with the number of keys that occur more than once (not the number of extra rows)."""
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("duplicate_keys"))
    )


def audit_table(df: DataFrame, time_column: str) -> DataFrame:
    """Return one row with the row count, duplicate key count and null counts for required columns."""
    required_columns = {
        "null_names": "ship_name",
        "null_times": time_column,
        "null_lats": "lat",
        "null_lons": "lon",
    }
    key_counts = df.groupBy("ship_name", time_column).agg(
        F.count("*").alias("n_rows"),
        *[
            F.count_if(F.isnull(column)).alias(metric)
            for metric, column in required_columns.items()
        ],
    )
    return key_counts.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        F.count_if(F.col("n_rows") > 1).alias("duplicate_keys"),
        *[sum_or_zero(metric).alias(metric) for metric in required_columns],
    )


def reconcile_runs(
    run_log: DataFrame, fixes: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return stored minus logged row counts and a reconciliation status for each run timestamp."""
    count_deltas = (
        run_log.selectExpr(
            "run_at",
            "1L AS summaries",
            "-published_rows AS published",
            "-rejected_rows AS rejected",
        )
        .union(fixes.selectExpr("elt_published_at", "0L", "1L", "0L"))
        .union(rejects.selectExpr("elt_rejected_at", "0L", "0L", "1L"))
    )
    status = (
        F.when(F.col("n_summaries") == 0, "unlogged")
        .when(F.expr("published_gap = 0 AND rejected_gap = 0"), "ok")
        .otherwise("mismatch")
    )
    return (
        count_deltas.groupBy("run_at")
        .agg(
            F.sum("summaries").alias("n_summaries"),
            F.sum("published").alias("published_gap"),
            F.sum("rejected").alias("rejected_gap"),
        )
        .withColumn("status", status)
    )
