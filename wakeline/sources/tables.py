"""Batch and streaming readers for source tables, always with an explicit schema."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.sources import files

ROW_INDEX = "row_index"


def table_location(data_dir: str, table_name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from `schemas.TABLES`."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        table_location(data_dir, table_name)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame of literal rows whose exact size the optimizer knows."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_row_index(df: DataFrame) -> DataFrame:
    """Add each row's index within its Parquet file.

    Used as the last sort key, it is a deterministic tiebreaker for identical rows, so even a large
    number of exact duplicates can be distributed across tasks.
    """
    return df.withColumn(ROW_INDEX, F.col("_metadata.row_index"))


def stream_files(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files at `location` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_folder(spark, location):
        # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
        parent, slash, file_name = location.rpartition("/")
        location = f"{parent}{slash}{{{file_name}}}"
    return reader.parquet(location)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table from `schemas.TABLES`, limiting each micro-batch to a few waves of tasks."""
    files_per_batch = 8 * spark.sparkContext.defaultParallelism
    return stream_files(
        spark,
        table_location(data_dir, table_name),
        schemas.TABLES[table_name],
        files_per_batch,
    )
