"""Split large, sorted groups into slices of roughly equal size.

This is range partitioning with explicit boundaries: a row's slice is a pure function of its key and
sort columns, so it is consistent across plan branches and task retries. Sampling is used only to
detect large groups and choose their boundaries; all rows are processed.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wakeline.operators.scans import Ordering
from wakeline.session import get_shuffle_partitions, get_max_task_rows
from wakeline.sources.scratch import checkpoint_with_metrics

SAMPLES_PER_SLICE = 16

# Beyond this count, slices get larger instead. This bounds the sample, the boundaries and every
# table with one row per slice, so they can be windowed and broadcast at any data volume.
MAX_SLICES = 2**18

# A slice ID is the group ID followed by this many bits for the slice's index within the group.
SLICE_BITS = 20


class Slices:
    """Range partitioning of rows grouped by `keys` and sorted by `order`, ascending with nulls last.

    The constructor samples `rows`, and counts them unless `n_rows` is given. The instance can then
    slice any DataFrame with those columns and a similar distribution, so build it from the stored
    table and reuse it for derived DataFrames. Rows that tie on `order` always share a slice.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
        slices_per_task: int = 4,
    ):
        self.keys, self.order = list(keys), list(order)
        suffix = uuid.uuid4().hex[:6]
        self.group_column = f"_group_{suffix}"
        self.slice_column = f"_slice_{suffix}"
        self._cuts = None
        self._most_cuts = 0
        self.has_long_tie = False
        self.cuts_by_number = isinstance(rows.schema[order[0]].dataType, NumericType)
        self.n_rows = n_rows = rows.count() if n_rows is None else n_rows
        if n_rows > get_max_task_rows(rows.sparkSession):
            self._place_cuts(rows, n_rows, slices_per_task)
            # Splitting on a numeric leading sort column is cheapest, unless too many rows share a value.
            if self.has_long_tie and self.cuts_by_number and len(order) > 1:
                self.cuts_by_number = False
                self._place_cuts(rows, n_rows, slices_per_task)

    @property
    def is_sliced(self) -> bool:
        """Whether any group is large enough to be split."""
        return self._most_cuts > 0

    @property
    def partition(self) -> list[str]:
        """The partition columns of `sliced` rows, which identify one task-sized part of a group."""
        return self.keys + (
            [self.slice_column, self.group_column] if self.is_sliced else []
        )

    def cut_groups(self) -> DataFrame:
        """Return the keys and group ID of each split group."""
        return self._cuts.select("_keys.*", self.group_column)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add a group ID (null for unsplit groups) and a slice ID.

        Slice IDs of split groups are unique and increase in sort order. Rows equal to a boundary
        get their own slice, which keeps all other slices small.
        """
        if not self.is_sliced or self.slice_column in rows.columns:
            return rows
        is_split = F.struct(*self.keys) == F.col("_keys")
        with_boundaries = (
            rows.withColumn(self.group_column, self._group_number())
            .join(F.broadcast(self._cuts), self.group_column, "left")
            .withColumns(
                {
                    self.group_column: F.when(is_split, F.col(self.group_column)),
                    "_at": F.when(F.isnotnull("_cuts"), self._cut_value()),
                    "_passed": F.lit(0),
                }
            )
        )
        # Binary search for the number of boundaries before the row, using one projection per bit.
        for bit in reversed(range(self._most_cuts.bit_length())):
            step_sql = (
                f"_passed + if(get(_cuts, _passed + {2**bit - 1}) < _at, {2**bit}, 0)"
            )
            with_boundaries = with_boundaries.withColumn("_passed", F.expr(step_sql))
        slice_index = F.expr(
            "if(_at IS NULL, 2 * size(_cuts) + 1, 2 * _passed + int(get(_cuts, _passed) <=> _at))"
        )
        slice_id = F.coalesce(
            F.shiftleft(self.group_column, SLICE_BITS) + slice_index, F.lit(-1)
        )
        return with_boundaries.select(
            *rows.columns, slice_id.alias(self.slice_column), self.group_column
        )

    def summarize_slices(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate the split groups to one row per slice."""
        sliced_rows = self.sliced(rows).filter(F.isnotnull(self.group_column))
        return sliced_rows.groupBy(self.slice_column, self.group_column).agg(
            *aggregates
        )

    def _group_number(self) -> Column:
        """Hash the keys to a group ID. On a hash collision, one of the groups stays unsplit."""
        return F.shiftright(F.xxhash64(*self.keys), SLICE_BITS)

    def _cut_value(self) -> Column:
        return (
            F.col(self.order[0])
            if self.cuts_by_number
            else nulls_last_struct(self.order)
        )

    def _place_cuts(self, rows: DataFrame, n_rows: int, slices_per_task: int) -> None:
        """Compute boundaries for groups that exceed the per-task row limit or a quarter of all rows."""
        max_task_rows = get_max_task_rows(rows.sparkSession)
        n_tasks = min(n_rows / max_task_rows, get_shuffle_partitions(rows.sparkSession))
        rows_per_slice = math.ceil(n_rows / min(n_tasks * slices_per_task, MAX_SLICES))
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample = rows.select(*self.keys, *self.order).sample(
            stride / rows_per_slice, seed=0
        )
        row_number = F.row_number().over(
            Ordering([self.group_column], self.order).forward
        )
        boundaries = (
            sample.withColumn(self.group_column, self._group_number())
            .withColumn("_place", row_number)
            .filter(F.col("_place") % stride == 0)
            .groupBy(self.group_column)
            .agg(
                F.first(F.struct(*self.keys)).alias("_keys"),
                F.sort_array(F.array_distinct(F.collect_list(self._cut_value()))).alias(
                    "_cuts"
                ),
                F.count("*").alias("_wanted"),
            )
            .filter(
                (F.col("_wanted") + 0.5) * rows_per_slice
                > min(max_task_rows, n_rows / 4)
            )
        )
        self._cuts, metrics = checkpoint_with_metrics(
            boundaries,
            n_cuts=F.sum("_wanted"),
            placed=F.max(F.size("_cuts")),
            lost=F.max(F.col("_wanted") - F.size("_cuts")),
        )
        if (metrics["n_cuts"] or 0) > 1.5 * MAX_SLICES:
            raise ValueError(
                f"The rows are far more than the {n_rows} that they were said to be."
            )
        self._most_cuts = metrics["placed"] or 0
        # Duplicate boundaries are dropped. One can occur by chance; more indicate a skewed sort key.
        self.has_long_tie = (metrics["lost"] or 0) > 1


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Combine columns into a nulls-last sort key. Null flags are needed because structs sort nulls first."""
    fields = (f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in columns)
    return F.expr(f"struct({', '.join(fields)})")
