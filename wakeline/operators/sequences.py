"""Ordered scans (previous row, last known value, running sum) over groups of any size.

A plain window processes each group in one task, so the ship with the most rows would bottleneck
the job. To handle this skew, large groups are split into slices. Each slice is scanned with a
regular window, and state from the other slices is computed from one summary row per slice. Results
do not depend on the slice boundaries. If no group is large, the plan reduces to a plain window.

    tracks = Sequences(fixes, keys=["ship_name"], order=["time_ts"])
    tracks.scan(fixes, previous=Previous("lat", "lon"), odometer=RunningSum("miles"))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.values import any_true
from wakeline.operators.keys import top_per_key
from wakeline.operators.scans import HAS_NEXT, HAS_PREVIOUS, LastKnown, Ordering, Scan
from wakeline.operators.slices import Slices, nulls_last_struct
from wakeline.session import repartition_for_sort
from wakeline.sources.scratch import checkpoint_with_metrics


class Sequences(Slices):
    """Sorted groups that support ordered scans, with large groups split into slices."""

    def scan(
        self, rows: DataFrame, ties: Sequence[str] = (), **scans: Scan
    ) -> DataFrame:
        """Add one column per named scan. `ties` lists tiebreaker columns for rows equal in `order`.

        The result keeps its slice columns, so scanning it again needs no further shuffle.
        """
        rows = self.sliced(rows)
        passthrough_cols = [name for name in rows.columns if name not in scans]
        ordering = Ordering(self.partition, [*self.order, *ties])
        local_results = [
            scan.within_slice(f"_in_{name}", ordering).alias(name)
            for name, scan in scans.items()
        ]
        if not self.is_sliced:
            return _with_scan_inputs(rows, scans).select(
                *passthrough_cols, *local_results
            )
        scanned = _with_scan_inputs(rows, scans).select(
            *passthrough_cols,
            *local_results,
            ordering.adjacent(F.lit(True)).alias(HAS_PREVIOUS),
            ordering.adjacent(F.lit(True), backward=True).alias(HAS_NEXT),
        )
        carry_in = self.carried_in(rows, ties, **scans).select(
            self.slice_column,
            *[F.col(name).alias(f"_carried_{name}") for name in scans],
        )
        results = [
            scan.combine(name, f"_carried_{name}").alias(name)
            for name, scan in scans.items()
        ]
        return scanned.join(F.broadcast(carry_in), self.slice_column, "left").select(
            *passthrough_cols, *results
        )

    def label_runs(
        self,
        rows: DataFrame,
        is_run_start: Column,
        columns: Sequence[str],
        ties: Sequence[str] = (),
    ) -> DataFrame:
        """Split each group into runs, starting a new one at every row where `is_run_start` is true.

        Adds a `first` struct to each row, holding `columns` from the first row of its run.
        """
        start_values = F.when(is_run_start, F.struct(*columns))
        labelled = self.scan(rows, ties, first=LastKnown(start_values))
        return labelled.withColumn("first", F.coalesce(start_values, "first"))

    def first_of_equals(
        self, rows: DataFrame, ties: Sequence[str], priority_order: Sequence[Column]
    ) -> DataFrame:
        """Deduplicate on the keys, `order` and `ties`, keeping the first row by `priority_order`.

        Subsequent scans reuse the shuffle and sort. However, all duplicates of a hot key would go to
        one task, so when that skew is detected, each task deduplicates locally before the shuffle.
        """
        rows = self.sliced(rows)
        dedup_cols = [*self.order, *ties]
        if self.has_long_tie:
            return top_per_key(rows, dedup_cols + self.partition, priority_order).drop(
                "place"
            )
        rows = repartition_for_sort(rows, self.partition, self.n_rows)
        window = Window.partitionBy(*self.partition).orderBy(
            *map(F.asc_nulls_last, dedup_cols), *priority_order
        )
        change_flags = [
            ~F.lag(name).over(window).eqNullSafe(F.col(name)) for name in dedup_cols
        ]
        is_first = any_true([F.lag(F.lit(True)).over(window).isNull(), *change_flags])
        return (
            rows.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
        )

    def carried_in(
        self, rows: DataFrame, ties: Sequence[str] = (), **scans: Scan
    ) -> DataFrame:
        """For each slice of a split group, compute every scan's result over the slices before it in scan order."""
        rows = _with_scan_inputs(self.sliced(rows), scans)
        is_numeric_key = self.cuts_by_number and len([*self.order, *ties]) == 1
        # Null sort keys get their own slice, so it is safe to replace them with any number.
        sort_key = (
            F.zeroifnull(self.order[0])
            if is_numeric_key
            else nulls_last_struct([*self.order, *ties])
        )
        summaries = [
            scan.summarize(rows.schema[f"_in_{name}"], sort_key, is_numeric_key).alias(
                name
            )
            for name, scan in scans.items()
        ]
        slice_ordering = Ordering([self.group_column], [self.slice_column])
        carry_cols = {
            name: scan.accumulate(name).over(
                slice_ordering.so_far(scan.backward, include_current=False)
            )
            for name, scan in scans.items()
        }
        return self.summarize_slices(rows, *summaries).withColumns(carry_cols)


def build_derived_sequences(
    rows: DataFrame, keys: Sequence[str], order: str
) -> tuple[DataFrame, Sequences]:
    """Checkpoint rows whose distribution matches no stored table, and build `Sequences` from the result."""
    rows, metrics = checkpoint_with_metrics(rows, n_rows=F.count("*"))
    return rows, Sequences(rows, keys, [order], metrics["n_rows"])


def scan_derived(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    ties: Sequence[str] = (),
    **scans: Scan,
) -> DataFrame:
    """Run a single scan over the result of `build_derived_sequences`."""
    rows, sequences = build_derived_sequences(rows, keys, order)
    return sequences.scan(rows, ties, **scans)


def _with_scan_inputs(rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
    return rows.withColumns({f"_in_{name}": scan.value for name, scan in scans.items()})
