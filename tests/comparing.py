"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wakeline.schemas import TABLES
from wakeline.sources.tables import table_location


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            location = Path(table_location(data_dir, name))
            if location.exists():
                connection.register(name, pq.read_table(location))
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            tolerance = 0 if name in ("time", "raw_time") else 1e-9
            matches = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            matches = pc.fill_null(pc.equal(left, right), True).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~matches | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not len(mismatch_indices), (
            f"{len(mismatch_indices)} rows differ in {name}, first {actual.take(mismatch_indices[:1]).to_pylist()}"
            f" instead of {expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, then by float columns rounded to ignore floating-point error."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 7) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
