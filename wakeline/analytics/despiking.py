"""Speed spike detection that compares each reading with the last accepted one.

Acceptance depends on all preceding readings, but a long track can still be processed in slices
with exact results. Speeds are bucketed into bands as wide as the maximum allowed jump. The last
accepted reading is always the latest in its band, because any later one in that band would have
been accepted. Each slice therefore has at most one candidate entry state per band. Every slice is
evaluated from each candidate, the exit states are chained along the track, and each slice is then
processed from its resolved entry state.

Within a task, only the last accepted reading is carried from one Arrow batch to the next.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import MAX_FIX_GAP
from wakeline.functions.times import from_epoch_micros
from wakeline.load.vessels import get_timestamped_reports
from wakeline.operators.kernels import fold_groups, map_groups
from wakeline.operators.keys import latest_per_key
from wakeline.operators.scans import LastKnown
from wakeline.operators.sequences import Sequences
from wakeline.settings import STANDARD_LIMITS, Limits
from wakeline.sources.scratch import checkpoint, materialize

SPIKES_SCHEMA = "ship_name STRING, micros BIGINT, sog DOUBLE, accepted_micros BIGINT, accepted_sog DOUBLE"
TRIALS_SCHEMA = "ship_name STRING, slice BIGINT, micros BIGINT, sog DOUBLE, is_entry BOOLEAN, exit_micros BIGINT, exit_sog DOUBLE"


def detect_speed_spikes(
    raw: DataFrame, limits: Limits = STANDARD_LIMITS, lookback: int = MAX_FIX_GAP
) -> DataFrame:
    """Return each speed spike with the last accepted reading before it.

    A spike differs by more than `limits.max_sog_diff` from the last accepted reading within `lookback`.
    Unlike the load's validation rule, this accepts the valid reading that follows a spike.
    """
    valid = get_timestamped_reports(raw).filter(
        F.col("sog").between(limits.sog_min, limits.sog_max)
    )
    readings = valid.groupBy("micros", "ship_name").agg(F.min("sog").alias("sog"))
    tracks = Sequences(valid, ["ship_name"], ["micros"], n_rows=raw.count())
    rule = SpikeRule(limits.max_sog_diff, lookback)
    keys = ["ship_name"]
    if tracks.is_sliced:
        readings = _with_slice_entry_readings(
            materialize(readings), tracks, rule, limits
        )
        keys = ["ship_name", "slice"]
    return fold_groups(
        readings, keys, ["micros"], rule.list_spikes, SPIKES_SCHEMA
    ).select(
        "ship_name",
        from_epoch_micros("micros").alias("time_ts"),
        "sog",
        from_epoch_micros("accepted_micros").alias("accepted_ts"),
        "accepted_sog",
    )


@dataclass(frozen=True)
class SpikeRule:
    """Spike detection thresholds and the Arrow kernels that apply them to track segments."""

    max_jump: float
    memory: int

    def spikes(self, times: np.ndarray, speeds: np.ndarray) -> dict[int, int]:
        """Map each spike's index to that of the last accepted reading. The first reading is always accepted."""
        spike_to_accepted, row = {}, 0
        # A run of spikes can only start where consecutive readings differ by more than max_jump.
        for accepted in np.flatnonzero(np.abs(np.diff(speeds)) > self.max_jump):
            if accepted < row:
                continue
            for row in range(accepted + 1, len(times)):
                is_recent = times[row] - times[accepted] <= self.memory
                if (
                    not is_recent
                    or abs(speeds[row] - speeds[accepted]) <= self.max_jump
                ):
                    break
                spike_to_accepted[row] = accepted
        return spike_to_accepted

    def list_spikes(
        self, segments: pa.Table, bounds: np.ndarray
    ) -> tuple[pa.Table, pa.Table]:
        """Return the spikes and the last accepted reading. Each segment must start with an accepted reading."""
        times = segments["micros"].to_numpy()
        speeds = segments["sog"].to_numpy()
        spike_to_accepted = {
            start + row: start + accepted
            for start, end in pairwise(bounds)
            for row, accepted in self.spikes(
                times[start:end], speeds[start:end]
            ).items()
        }
        rows, accepted = (
            np.array(list(spike_to_accepted.items()), dtype=np.int64).reshape(-1, 2).T
        )
        spikes = (
            segments.select(["ship_name", "micros", "sog"])
            .take(rows)
            .append_column("accepted_micros", pa.array(times[accepted]))
            .append_column("accepted_sog", pa.array(speeds[accepted]))
        )
        return spikes, segments.take(
            [spike_to_accepted.get(len(segments) - 1, len(segments) - 1)]
        )

    def try_entries(
        self, slices: pa.Table, bounds: np.ndarray
    ) -> tuple[pa.Table, pa.Table]:
        """Compute the exit state (last accepted reading) for each candidate entry state of each slice.

        Returns all results and, separately, those of the last slice. Each row's exit state is initially
        its own reading. A track's first slice has no entry state and starts from its first reading.
        """
        times, speeds, is_entry = (
            slices[name].to_numpy() for name in ("exit_micros", "exit_sog", "is_entry")
        )
        exit_by_entry = {}
        for start, end in pairwise(bounds):
            entries_end = start + max(is_entry[start:end].sum(), 1)
            for entry in range(start, entries_end):
                rows = np.append(entry, np.arange(entries_end, end))
                last = len(rows) - 1
                exit_by_entry[entry] = rows[
                    self.spikes(times[rows], speeds[rows]).get(last, last)
                ]
        trials = (
            slices.drop_columns(["exit_micros", "exit_sog"])
            .take(list(exit_by_entry))
            .append_column("exit_micros", pa.array(times[list(exit_by_entry.values())]))
            .append_column("exit_sog", pa.array(speeds[list(exit_by_entry.values())]))
        )
        return trials, trials.filter(np.array(list(exit_by_entry)) >= bounds[-2])


def _with_slice_entry_readings(
    readings: DataFrame, tracks: Sequences, rule: SpikeRule, limits: Limits
) -> DataFrame:
    """Assign readings to a `slice` and seed each slice with the last reading accepted before it."""
    band = F.floor((F.col("sog") - limits.sog_min) / rule.max_jump)
    latest_in_band = {
        f"band_{index}": LastKnown(F.when(band == index, F.struct("micros", "sog")))
        for index in range(int((limits.sog_max - limits.sog_min) / rule.max_jump) + 1)
    }
    slice_keys = ["ship_name", F.col(tracks.slice_column).alias("slice")]
    candidate_entries = (
        tracks.carried_in(readings, **latest_in_band)
        .join(F.broadcast(tracks.cut_groups()), tracks.group_column)
        .select(
            *slice_keys,
            F.inline(F.array_compact(F.array(*latest_in_band))),
            F.lit(True),
        )
    )
    slice_readings = tracks.sliced(readings).withColumn("is_entry", F.lit(False))
    columns = [*slice_keys, "micros", "sog", "is_entry"]
    split_tracks = slice_readings.filter(F.isnotnull(tracks.group_column)).select(
        *columns
    )
    initial_states = split_tracks.union(candidate_entries).selectExpr(
        "*", "micros AS exit_micros", "sog AS exit_sog"
    )
    partial_trials = fold_groups(
        initial_states, ["slice"], ["micros"], rule.try_entries, TRIALS_SCHEMA
    )
    trials = latest_per_key(
        partial_trials, ["ship_name", "slice", "micros"], "exit_micros"
    )
    entries = checkpoint(
        map_groups(
            trials, ["ship_name"], ["slice"], _resolve_slice_entries, TRIALS_SCHEMA
        )
    )
    return slice_readings.select(*columns).union(
        entries.drop("exit_micros", "exit_sog")
    )


def _resolve_slice_entries(trials: pa.Table, bounds: np.ndarray) -> pa.Table:
    """For each slice of a track, select the candidate entry state that matches the previous slice's exit state."""
    slices, entries, exits = (
        trials[name].to_numpy() for name in ("slice", "micros", "exit_micros")
    )
    is_selected = np.zeros(len(trials), dtype=bool)
    for start, end in pairwise(bounds):
        last_selected = start
        for row in range(start + 1, end):
            if (
                slices[row] != slices[last_selected]
                and entries[row] == exits[last_selected]
            ):
                is_selected[row], last_selected = True, row
    return trials.filter(is_selected)
