"""Working space that outlives any executor: the shared folder in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wakeline.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
COALESCE_CACHED_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = files.create_temporary_folder(
            spark, f"file:{tempfile.gettempdir()}", "wakeline"
        )
    if not (sc.getCheckpointDir() or "").startswith(
        files.qualify_path(spark, checkpoint_dir)
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return files.create_temporary_folder(spark, get_checkpoint_folder(spark), prefix)


def materialize(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Materialize a large DataFrame for reuse. Pass a new `location` to keep it after the application exits.

    The data is written as Parquet so that downstream reads benefit from column pruning.
    """
    spark = rows.sparkSession
    location = location or f"{create_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of a DataFrame that is read in full, such as an iterative algorithm's state."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that its first action populates without an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        observation,
    )


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with aggregate metrics computed in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return checkpoint(rows), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed.

    Unlike a plain `persist`, this lets AQE coalesce small partitions, which avoids small output files.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(COALESCE_CACHED_KEY)
    conf.set(COALESCE_CACHED_KEY, "true")
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
        conf.set(COALESCE_CACHED_KEY, previous_value)
