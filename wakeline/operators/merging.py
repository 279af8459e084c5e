"""Merge a batch into a table partitioned by day, reading only the days present in the batch."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import Lookup
from wakeline.operators.pruning import DayCounts
from wakeline.sources.target import Run


def append_new_rows(run: Run, table: str, df: DataFrame) -> DataFrame:
    """Append the distinct rows not already in the table, and return them as stored. `df` must have no nulls."""
    new_rows = df.distinct()
    day_counts = run.count_days(table, df)
    if not run.is_unwritten(table, day_counts.days):
        new_rows = new_rows.join(
            run.read(table, day_counts.days), df.columns, "left_anti"
        )
    return run.append(table, new_rows, day_counts)


def merge_aggregates(
    run: Run,
    table: str,
    batch_aggregates: DataFrame,
    keys: Sequence[str],
    combiners: Mapping[str, Callable[[Column, Column], Column]],
) -> None:
    """Merge a batch's aggregates, one row per key, into the stored aggregates.

    `combiners` maps each column to a function that combines the stored and new values, such as
    `operator.add` or `F.greatest`. Rows whose key is not in the batch are unchanged.
    """
    joined, day_counts = _with_stored_value(
        run, table, batch_aggregates, keys, F.struct(*combiners)
    )
    merged_columns = {
        name: F.when(F.isnull("_stored"), F.col(name)).otherwise(
            combine(F.col("_stored")[name], F.col(name))
        )
        for name, combine in combiners.items()
    }
    run.upsert(table, joined.withColumns(merged_columns), keys, day_counts)


def upsert_by_rank(
    run: Run, table: str, updates: DataFrame, keys: Sequence[str], rank: Column
) -> None:
    """Upsert `updates`, one row per key, where the key is new or `rank` is less than the stored row's.

    This operation is idempotent.
    """
    joined, day_counts = _with_stored_value(run, table, updates, keys, rank)
    run.upsert(
        table,
        joined.filter(F.isnull("_stored") | (rank < F.col("_stored"))),
        keys,
        day_counts,
    )


def _with_stored_value(
    run: Run, table: str, df: DataFrame, keys: Sequence[str], value: Column
) -> tuple[DataFrame, DayCounts]:
    """Add the matching stored row's `value` as `_stored`, using null-safe key equality."""
    composite_key = F.struct(*keys).alias("_key")
    batch = Lookup(df.select("*", composite_key), ["_key"])
    day_counts = run.count_days(table, batch.table)
    stored = run.read(table, day_counts.days).select(
        composite_key, value.alias("_stored")
    )
    # For a small batch, a broadcast semi-join filters the stored days without shuffling them.
    return (
        batch.table.join(
            stored.join(batch.hinted, "_key", "left_semi"), "_key", "left"
        ),
        day_counts,
    )
