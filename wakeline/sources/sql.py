"""Helpers for running SQL files against stored tables and DataFrames registered as temporary views."""

import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

PLAIN_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def require_identifier(name: str) -> str:
    """Return `name` if it is a single unquoted SQL identifier; otherwise raise ValueError."""
    if not PLAIN_IDENTIFIER.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain SQL identifier")
    return name


@contextmanager
def temporary_views(frames: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register DataFrames as temporary views and drop them when the block exits, even on error.

    A name that is already in use raises an error, so existing views are never replaced or dropped.
    Queries built inside the block remain valid after it exits.
    """
    with ExitStack() as cleanup:
        for name, df in frames.items():
            df.createTempView(require_identifier(name))
            cleanup.callback(df.sparkSession.catalog.dropTempView, name)
        yield


def run_statement(
    spark: SparkSession,
    sql_file: Traversable,
    params: Mapping[str, object] | list | None = None,
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the parameterized statement in `sql_file`, a `pathlib.Path` or a package resource.

    Use `:name` markers for `params` and `IDENTIFIER(:name)` markers for `tables`. Spark binds
    both, so caller input is never interpolated into the SQL. A statement without table markers
    may instead use positional `?` markers, with `params` passed as a list.
    """
    if tables:
        params = {
            **(params or {}),
            **{marker: require_identifier(name) for marker, name in tables.items()},
        }
    return spark.sql(sql_file.read_text(encoding="utf-8"), args=params)
