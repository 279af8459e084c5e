"""Apply vectorized Python functions to sorted groups, for the few steps that SQL cannot express."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import wakeline

Kernel = Callable[[pa.Table, np.ndarray], pa.Table]
StatefulKernel = Callable[[pa.Table, np.ndarray], tuple[pa.Table, pa.Table]]


def register_pickle_by_value() -> None:
    """Serialize kernels by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(wakeline)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Apply `kernel(table, bounds)` to complete groups, each sorted by `order_by`.

    Group i is `table[bounds[i]:bounds[i + 1]]`. Unlike `applyInPandas`, each call receives many
    groups, so small groups cost no more per row than large ones. Keys must not be null, and the
    caller must ensure that each group fits in memory.
    """
    keys = list(keys)
    register_pickle_by_value()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            yield from kernel(table, _group_bounds(table, keys)).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: StatefulKernel,
    schema: str,
) -> DataFrame:
    """Apply a stateful kernel one Arrow batch at a time. Like `map_groups`, but for groups of any size.

    The last group in a batch may be incomplete. Along with its output, the kernel returns a few rows
    that hold that group's state so far, which are prepended to the next batch.
    """
    keys = list(keys)
    register_pickle_by_value()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*state_batches, batch])
            output, state = kernel(table, _group_bounds(table, keys))
            state_batches = state.cast(batch.schema).to_batches()
            yield from output.to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group spans two output tables."""
    pending = []
    for batch in batches:
        last_group_start = _group_bounds(batch, keys)[-2]
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _group_bounds(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    key_changes = [
        np.asarray(pc.not_equal(table[key][1:], table[key][:-1])) for key in keys
    ]
    return np.concatenate(
        [[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1, [len(table)]]
    )
