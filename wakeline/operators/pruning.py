"""Prune reads of historical data to the days and keys relevant to a batch."""

import operator
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wakeline.functions.times import (
    CALENDAR_END,
    CALENDAR_START,
    DAY,
    SECOND,
    nearest_micros,
)
from wakeline.operators.membership import BloomFilter
from wakeline.session import get_broadcast_threshold

# Days are numbered from the epoch. Null and out-of-range times map to a sentinel day before CALENDAR_START.
NO_DAY = CALENDAR_START * SECOND // DAY - 1
LAST_DAY = CALENDAR_END * SECOND // DAY - 1

MAX_RANGES = 10_000
FILTER_RANGES = 16

# Conservative size estimate for one report's hashes in a broadcast table.
BROADCAST_KEY_BYTES = 256


def day_number(df: DataFrame, column: str) -> Column:
    """Return the epoch day of a date, timestamp or double (epoch seconds) column. Never null."""
    if isinstance(df.schema[column].dataType, DoubleType):
        day = (
            F.call_function("div", nearest_micros(column) - NO_DAY * DAY, F.lit(DAY))
            + NO_DAY
        )
        return F.coalesce(day, F.lit(NO_DAY)).cast("int")
    day = F.greatest(F.unix_date(F.col(column).cast("date")), F.lit(NO_DAY))
    return F.least(day, F.lit(LAST_DAY))


@dataclass(frozen=True)
class Days:
    """A set of day numbers, stored as sorted inclusive ranges."""

    ranges: tuple[tuple[int, int], ...] = ((NO_DAY, LAST_DAY),)

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Days":
        """Return the days present in `column`."""
        return DayCounts.of(df, column).days

    @classmethod
    def covering(
        cls, ranges: Iterable[Sequence[int]], max_ranges: int = MAX_RANGES
    ) -> "Days":
        """Return the union of `ranges`, filling the smallest gaps to stay within `max_ranges`."""
        bounds = np.array(
            ranges if isinstance(ranges, np.ndarray) else list(ranges), int
        ).reshape(-1, 2)
        starts, ends = bounds[bounds[:, 0].argsort()].T
        ends = np.maximum.accumulate(ends)
        gaps = starts[1:] - ends[:-1] - 1
        widest_indices = np.argsort(-gaps, kind="stable")[: max_ranges - 1]
        splits = np.sort(widest_indices[gaps[widest_indices] > 0])
        starts = np.append(starts[:1], starts[splits + 1])
        ends = np.append(ends[splits], ends[-1:])
        return cls(tuple(zip(starts.tolist(), ends.tolist(), strict=True)))

    def overlaps(self, ranges: Iterable[Sequence[int]]) -> bool:
        """Return whether any of `ranges` contains a day in this set."""
        for first, last in ranges:
            index = bisect_left(self.ranges, first, key=operator.itemgetter(1))
            if index < len(self.ranges) and self.ranges[index][0] <= last:
                return True
        return False

    def coarse(self) -> "Days":
        """Return a superset of these days with few enough ranges for a compact filter predicate.

        A single min-max range is not enough, because one faulty clock can widen it to the entire
        history.
        """
        return Days.covering(self.ranges, FILTER_RANGES)

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Filter `df` to the `coarse` days. For a stored date or timestamp, the filter is pushed down to the scan."""
        data_type = df.schema[column].dataType
        predicates = []
        for first, last in self.coarse().ranges:
            if isinstance(data_type, DoubleType):
                predicates.append(day_number(df, column).between(first, last))
                continue
            start, end = (
                F.date_from_unix_date(F.lit(day)).cast(data_type)
                for day in (first, last + 1)
            )
            before_end = F.col(column) < end if last < LAST_DAY else F.lit(True)
            predicates.append(
                before_end & (F.col(column) >= start)
                if first > NO_DAY
                else before_end | F.isnull(column)
            )
        return df.filter(reduce(operator.or_, predicates, F.lit(False)))


@dataclass(frozen=True, eq=False)
class DayCounts:
    """Row counts per day. The number of days is bounded by the supported calendar range."""

    numbers: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "DayCounts":
        """Count the rows of `df` per day of `column`."""
        counts = df.groupBy(day_number(df, column)).count().toArrow()
        return cls(*[values.to_numpy() for values in counts.columns])

    @property
    def total(self) -> int:
        """The total row count."""
        return int(self.n_rows.sum())

    @property
    def days(self) -> Days:
        """The days with at least one row."""
        return Days.covering(np.column_stack([self.numbers, self.numbers]))

    def within(self, days: Days) -> int:
        """Return the number of rows on the given days."""
        range_masks = (
            (self.numbers >= first) & (self.numbers <= last)
            for first, last in days.ranges
        )
        return sum(int(self.n_rows[mask].sum()) for mask in range_masks)

    def split(self, row_threshold: float) -> tuple[list[int], Days]:
        """Split into the days with at least `row_threshold` rows and the remaining days."""
        is_large = self.n_rows >= row_threshold
        return (
            self.numbers[is_large].tolist(),
            DayCounts(self.numbers[~is_large], self.n_rows[~is_large]).days,
        )


def stored_among(
    incoming: DataFrame,
    stored: DataFrame,
    time_column: str,
    day_counts: DayCounts | None = None,
) -> DataFrame:
    """Return all keys of `stored` that appear in `incoming`, possibly with a few false positives.

    `day_counts` gives the incoming keys per day of `time_column`, accurate to within a factor of two.
    The scan of `stored` is pruned to those days, and incoming key hashes are transferred only for days
    that `stored` contains, which is almost none for a batch of new reports. Large key sets are broadcast
    as a Bloom filter, so `stored` is shuffled only if the batch is too large even for that.
    """
    day_counts = day_counts or DayCounts.of(incoming, time_column)
    stored = day_counts.days.select(stored, time_column).select(*incoming.columns)
    n_incoming = day_counts.total
    max_broadcast_keys = (
        get_broadcast_threshold(stored.sparkSession) / BROADCAST_KEY_BYTES
    )
    if n_incoming > max_broadcast_keys:
        shared_days = Days.of(stored, time_column).coarse()
        incoming = shared_days.select(incoming, time_column)
        n_incoming = day_counts.within(shared_days)
    if (
        n_incoming > max_broadcast_keys
        and incoming.dtypes == stored.dtypes
        and BloomFilter.has_room(stored.sparkSession, n_incoming)
    ):
        candidates, _ = BloomFilter(incoming, n_incoming).split(stored)
        return candidates
    hashes = incoming.select(F.xxhash64(*incoming.columns).alias("offered"))
    hashes = (
        F.broadcast(hashes) if n_incoming <= max_broadcast_keys else hashes.distinct()
    )
    return stored.join(
        hashes, F.xxhash64(*stored.columns) == F.col("offered"), "left_semi"
    )
