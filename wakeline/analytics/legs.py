"""Shared constants and helpers for analyzing the tracks and legs of published fixes.

A track is one ship's fixes in time order. A leg connects two consecutive fixes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import great_circle_miles
from wakeline.functions.times import HOUR, MINUTE, epoch_micros
from wakeline.operators.scans import Next, Previous
from wakeline.operators.sequences import Sequences

RESTING_BELOW_KNOTS = 0.5
UNDER_WAY_FROM_KNOTS = 2.0
MAX_SPEED_KNOTS = 100.0
MAX_FIX_GAP = 30 * MINUTE

# Timestamp and position columns of a fix.
POINT_COLUMNS = ("micros", "lat", "lon")


def build_ship_tracks(fixes: DataFrame) -> tuple[DataFrame, Sequences]:
    """Return the fixes with epoch microseconds in `micros`, and the per-ship sequences used to scan them."""
    timed_fixes = fixes.withColumn("micros", epoch_micros("time_ts"))
    return timed_fixes, Sequences(timed_fixes, ["ship_name"], ["micros"])


def with_previous_fix(fixes: DataFrame, *columns: str) -> DataFrame:
    """Add `micros` and a `previous` struct holding the previous fix's `micros` and `columns`."""
    timed_fixes, tracks = build_ship_tracks(fixes)
    return tracks.scan(timed_fixes, previous=Previous("micros", *columns))


def with_two_neighbours(
    timed_fixes: DataFrame, tracks: Sequences, *columns: str
) -> DataFrame:
    """Add the two points on either side of each fix: `earlier`, `previous`, `next` and `later`.

    `previous` also includes `columns`.
    """
    with_adjacent = tracks.scan(
        timed_fixes,
        previous=Previous(*POINT_COLUMNS, *columns),
        next=Next(*POINT_COLUMNS),
    )
    with_neighbours = tracks.scan(
        with_adjacent, earlier=Previous("previous"), later=Next("next")
    )
    return with_neighbours.withColumns(
        {"earlier": F.col("earlier.previous"), "later": F.col("later.next")}
    )


def is_resting(sog_column: str = "sog") -> Column:
    """Return whether a ship is stationary, or null if its speed is unknown."""
    return F.col(sog_column) < RESTING_BELOW_KNOTS


def is_under_way(sog_column: str = "sog") -> Column:
    """Return whether a ship is under way, or null if its speed is unknown."""
    return F.col(sog_column) >= UNDER_WAY_FROM_KNOTS


class Move:
    """Column expressions for the movement between two points.

    `start` and `end` name struct columns. An omitted endpoint defaults to the current row.
    """

    def __init__(self, start: str | None = None, end: str | None = None):
        self._start = f"{start}." if start else ""
        self._end = f"{end}." if end else ""

    @property
    def ends(self) -> tuple[str, str, str, str]:
        """Latitude and longitude column names of the start and end points."""
        return (
            f"{self._start}lat",
            f"{self._start}lon",
            f"{self._end}lat",
            f"{self._end}lon",
        )

    @property
    def micros(self) -> Column:
        """Elapsed time in microseconds."""
        return F.expr(f"{self._end}micros - {self._start}micros")

    @property
    def hours(self) -> Column:
        """Elapsed time in hours."""
        return self.micros / HOUR

    @property
    def miles(self) -> Column:
        """Great-circle distance in nautical miles."""
        return great_circle_miles(*self.ends)

    @property
    def knots(self) -> Column:
        """Implied speed in knots, or null if the elapsed time is zero."""
        return F.try_divide(self.miles, self.hours)


LEG = Move(start="previous")
