"""Helpers for temporarily setting Spark session config in tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wakeline.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY

# Force small inputs through the large-table code paths: group splitting and salted shuffle joins.
LARGE_DATA_CONF = {
    TASK_ROWS_KEY: "20",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)
