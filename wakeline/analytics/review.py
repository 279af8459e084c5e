"""Inspect stored tables: preview their latest rows, and audit and profile a whole target."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.analytics.audits import audit_table
from wakeline.analytics.profiling import describe
from wakeline.functions.times import epoch_seconds
from wakeline.load.feed import REJECTS, SILVER
from wakeline.operators.keys import top_per_key
from wakeline.schemas import MEASURES, MOTION
from wakeline.sources.target import Target

PREVIEW_SCHEMA = (
    f"table_name STRING, {schemas.REPORTS}, rot DOUBLE, acceleration DOUBLE, "
    "distance_traveled DOUBLE, dq_reason STRING, written_at TIMESTAMP_NTZ"
)

# Columns to profile in each target table. The time column must come first.
PROFILED_COLUMNS = {
    SILVER: ["time_ts", *MEASURES, *MOTION],
    REJECTS: ["raw_time", *MEASURES],
}


def read_stored_tables(target: Target) -> dict[str, DataFrame]:
    """Read a vessel target's published and quarantine tables, both as of its latest run."""
    table_parts = target.latest().tables
    return {
        name: target.read_parts(name, table_parts.get(name, {}))
        for name in PROFILED_COLUMNS
    }


def audit_and_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the tables from `read_stored_tables` by column, adding row and duplicate key counts."""
    audits = [
        audit_table(tables[name], time_col).select(
            F.lit(name).alias("table_name"), "n_rows", "duplicate_keys"
        )
        for name, (time_col, *_) in PROFILED_COLUMNS.items()
    ]
    profile = describe(
        {
            name: tables[name].select(*columns)
            for name, columns in PROFILED_COLUMNS.items()
        }
    )
    joined = profile.join(reduce(DataFrame.union, audits), "table_name")
    return joined.select(
        "table_name", "column_name", "n_rows", "duplicate_keys", *profile.columns[2:]
    )


def to_preview_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Conform raw, published or quarantined rows to `PREVIEW_SCHEMA`, filling missing columns with null."""
    if "time_ts" in df.columns:
        df = df.withColumn("time", epoch_seconds("time_ts"))
    column_mapping = {
        "raw_time": "time",
        "elt_published_at": "written_at",
        "elt_rejected_at": "written_at",
    }
    return (
        df.withColumnsRenamed(column_mapping)
        .withColumn("table_name", F.lit(table_name))
        .to(StructType.fromDDL(PREVIEW_SCHEMA))
    )


def newest_rows(tables: Mapping[str, DataFrame], n: int = 10) -> DataFrame:
    """Return the latest `n` rows of each table by event time, or by write time for rejects."""
    preview_cols = StructType.fromDDL(PREVIEW_SCHEMA).names[1:]
    is_reject = F.col("table_name").isin(
        [name for name, df in tables.items() if "dq_reason" in df.columns]
    )
    rejected_at = F.when(is_reject, F.col("written_at"))
    reported_at = F.when(~is_reject, F.col("time"))
    order_by = [
        rejected_at.desc(),
        reported_at.desc(),
        *map(F.asc_nulls_last, preview_cols),
    ]
    previews = [
        to_preview_schema(name, df).orderBy(*order_by).limit(n)
        for name, df in tables.items()
    ]
    return top_per_key(
        reduce(DataFrame.union, previews), ["table_name"], order_by, n
    ).select("table_name", "place", *preview_cols)
