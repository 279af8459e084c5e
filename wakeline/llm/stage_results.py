"""Checkpoint pipeline stage outputs so that an interrupted run can resume.

Each stage attempt writes to its own Parquet directory. A stage is committed once its manifest,
`<stage>.json`, points to that directory, so partial output is never read and nothing is overwritten.
"""

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.sources import files
from wakeline.sources.scratch import materialize

log = logging.getLogger(__name__)


class StageCheckpoints:
    """Checkpoints in `checkpoint_dir` for a sequence of stages, the first of which reads `source`.

    Inputs are identified by path only. Use a new directory if the data or code has changed in place.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, source: str):
        self._spark = spark
        self._folder = files.qualify_path(spark, checkpoint_dir)
        self._input = files.qualify_path(spark, source)

    def stored(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the next stage's output from Parquet, computing it first if no run has committed it.

        Raises `ValueError` if the existing checkpoint was built from a different input.
        """
        manifest_path = f"{self._folder}/{stage}.json"
        if not files.exists(self._spark, manifest_path):
            files.create_text(
                self._spark, manifest_path, json.dumps(self._write(stage, compute()))
            )
        manifest = json.loads(files.read_text(self._spark, manifest_path))
        if manifest["input"] != self._input:
            raise ValueError(
                f"{manifest_path} was made from {manifest['input']}, not from {self._input}."
            )
        self._input, data_path = manifest["rows"], f"{self._folder}/{manifest['rows']}"
        log.info("%s: %d rows in %s", stage, manifest["n_rows"], data_path)
        return self._spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            data_path
        )

    def _write(self, stage: str, df: DataFrame) -> dict:
        attempt_dir = f"{stage}-{uuid.uuid4().hex}"
        n_rows = materialize(df, f"{self._folder}/{attempt_dir}").count()
        return {
            "input": self._input,
            "rows": attempt_dir,
            "n_rows": n_rows,
            "schema": df.schema.jsonValue(),
        }
