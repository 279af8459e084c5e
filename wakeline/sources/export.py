"""Globally sorted exports for consumers that read the output files sequentially."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import get_shuffle_partitions, get_max_task_rows
from wakeline.sources.tables import create_literal_df

# Spark pads part file numbers to five digits. Beyond that, file name order would differ from row order.
MAX_FILES = 100_000


def export_sorted(
    df: DataFrame, sort_keys: Sequence[str], columns: Sequence[str], location: str
) -> DataFrame:
    """Write `columns` to Parquet, globally sorted by `sort_keys` (ascending, nulls last).

    File name order matches row order. Returns the written rows with their 1-based position as `row_no`.
    """
    spark = df.sparkSession
    sort_exprs = [F.asc_nulls_last(name) for name in sort_keys]
    # Size partitions by row count, because coalescing by bytes would merge highly compressible ranges.
    n_files = min(
        1 + 8 * df.count() // get_max_task_rows(spark),
        get_shuffle_partitions(spark),
        MAX_FILES,
    )
    sorted_df = (
        df.repartitionByRange(n_files, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .select(*columns)
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(location)

    exported_df = spark.read.schema(sorted_df.schema).parquet(location)
    indexed_df = exported_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    # One row per file, so at most MAX_FILES rows are collected and broadcast.
    file_row_counts = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    file_offsets = zip(
        file_row_counts, accumulate(file_row_counts.values(), initial=0), strict=False
    )
    offsets_df = create_literal_df(
        spark, list(file_offsets), "_file STRING, _offset BIGINT"
    )
    row_no = F.expr("_offset + _row + 1").alias("row_no")
    return indexed_df.join(F.broadcast(offsets_df), "_file").select(row_no, *columns)
