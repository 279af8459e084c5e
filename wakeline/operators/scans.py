"""Scan types: window computations over a row's preceding or following rows.

Each type defines how to compute a local result within one slice of a group, and how to combine it
with a summary of the other slices. `sequences.Sequences.scan` runs both steps.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wakeline.functions.values import ColumnLike, as_column

# Flag columns available to `combine`: whether the row has a previous or next row in its own slice.
HAS_PREVIOUS = "_has_previous"
HAS_NEXT = "_has_next"


class Ordering:
    """Window specs for scanning a partition forward or backward."""

    def __init__(self, partition_cols: Sequence[str], order: Sequence[str]):
        self._window = Window.partitionBy(*partition_cols)
        self._order = order
        self.forward = self._window.orderBy(*map(F.asc_nulls_last, order))

    def adjacent(self, value: ColumnLike, backward: bool = False) -> Column:
        """Return `value` from the previous row, or from the next row if `backward`."""
        return (F.lead(value) if backward else F.lag(value)).over(self.forward)

    def so_far(
        self, backward: bool = False, include_current: bool = True
    ) -> WindowSpec:
        """Return the cumulative window frame up to the current row, in scan order."""
        window = self.forward
        if backward:
            window = self._window.orderBy(*map(F.desc_nulls_first, self._order))
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )


class Scan(ABC):
    """Base class for a value computed from preceding rows, or from following rows if `backward`."""

    def __init__(self, value: ColumnLike, backward: bool = False):
        self.value = as_column(value)
        self.backward = backward

    @abstractmethod
    def accumulate(self, value: str) -> Column:
        """Return the aggregate expression that reduces values in scan order."""

    @abstractmethod
    def combine(self, local_col: str, carry_col: str) -> Column:
        """Merge the slice-local result with the carry-in from the slices scanned before it."""

    def within_slice(self, value: str, ordering: Ordering) -> Column:
        """Compute the slice-local result, ignoring the rest of the group."""
        return self.accumulate(value).over(ordering.so_far(self.backward))

    def summarize(
        self, value: StructField, sort_key: Column, is_numeric_key: bool
    ) -> Column:
        """Aggregate a slice to one value. `sort_key` orders the rows and is either numeric or a struct."""
        return self.accumulate(value.name)


class RunningSum(Scan):
    """Cumulative sum up to and including the current row, treating nulls as zero."""

    def __init__(self, value: ColumnLike, backward: bool = False):
        super().__init__(F.coalesce(value, F.lit(0)), backward)

    def accumulate(self, value):
        return F.sum(value)

    def combine(self, local_col, carry_col):
        return F.coalesce(carry_col, F.lit(0)) + F.col(local_col)


class RunningMax(Scan):
    """Cumulative maximum up to and including the current row, ignoring nulls."""

    def accumulate(self, value):
        return F.max(value)

    def combine(self, local_col, carry_col):
        return F.greatest(local_col, carry_col)


class LastKnown(Scan):
    """The last non-null value before the current row, skipping any number of nulls."""

    def accumulate(self, value):
        return F.last(value, ignorenulls=True)

    def combine(self, local_col, carry_col):
        return F.coalesce(local_col, carry_col)

    def within_slice(self, value, ordering):
        offset_fn = "lead" if self.backward else "lag"
        return F.expr(f"{offset_fn}({value}) IGNORE NULLS").over(ordering.forward)

    def summarize(self, value, sort_key, is_numeric_key):
        agg_fn = F.min_by if self.backward else F.max_by
        masked_sort_key = F.when(F.isnotnull(value.name), sort_key)
        if not (is_numeric_key and isinstance(value.dataType, StructType)):
            return agg_fn(value.name, masked_sort_key)
        # Aggregate per field: with only primitive types, Spark can use a hash aggregate and avoid a sort.
        fields = [
            agg_fn(f"{value.name}.{name}", masked_sort_key).alias(name)
            for name in value.dataType.names
        ]
        return F.when(F.count(value.name) > 0, F.struct(*fields))


class NextKnown(LastKnown):
    """The first non-null value after the current row."""

    def __init__(self, value: ColumnLike):
        super().__init__(value, backward=True)


class Previous(LastKnown):
    """Columns of the previous row, as a struct whose fields are null on a group's first row."""

    def __init__(self, *columns: str, backward: bool = False):
        super().__init__(F.struct(*columns), backward)
        self._columns = columns

    def within_slice(self, value, ordering):
        # Apply lag/lead per column to avoid shuffling or sorting the same data twice.
        return F.struct(
            *[
                ordering.adjacent(name, self.backward).alias(name)
                for name in self._columns
            ]
        )

    def combine(self, local_col, carry_col):
        has_adjacent = HAS_NEXT if self.backward else HAS_PREVIOUS
        fields = (
            f"if({has_adjacent}, {local_col}.`{n}`, {carry_col}.`{n}`) AS `{n}`"
            for n in self._columns
        )
        return F.expr(f"struct({', '.join(fields)})")


class Next(Previous):
    """Columns of the next row, as a struct whose fields are null on a group's last row."""

    def __init__(self, *columns: str):
        super().__init__(*columns, backward=True)
