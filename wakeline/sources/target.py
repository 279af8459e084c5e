"""Parquet tables with atomic multi-table commits and partitioning by day.

A run writes new directories and then one small manifest that lists each table's partitions and
their day ranges. Readers use the latest manifest, so an uncommitted run is never visible. Data
files are never modified or deleted, which also keeps previously read DataFrames valid.

    <location>/<table>/<random name>/stored_day=19792/*.parquet
    <location>/<table>/<random name>/stored_day=other/*.parquet
    <location>/runs/0000000001.json

Each write creates one partition per high-volume day. Sparse days, caused by late reports and faulty
clocks, share a single partition. A later run reads and rewrites only the partitions that overlap
its days. Partitioning does not shuffle rows, so a skewed day is written by all tasks.

A target supports one writer at a time. A conflicting writer fails at commit time.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.operators.membership import KeySet
from wakeline.operators.pruning import DayCounts, Days, day_number
from wakeline.session import get_max_task_rows
from wakeline.sources import files
from wakeline.sources.scratch import checkpoint
from wakeline.sources.tables import create_literal_df

# A day gets its own partition if it fills a task or holds this share of the rows being written.
SKEW_SHARE_THRESHOLD = 1 / 16
MAX_TRACKED_RANGES = 64
DAY_PARTITION_COLUMN = "stored_day"

# Maps a table's partition paths, oldest first, to the day ranges each may contain.
Parts = dict[str, Sequence[Sequence[int]]]


@dataclass(frozen=True)
class Commit:
    """The manifest of a committed run.

    Attributes:
        tables: The partitions of each table.
        marks: Progress markers recorded by jobs in this run or any earlier one.
        digested: For each digest, the number of source partitions it covers and a hash of their paths.
        summary: Metadata reported by this run.
    """

    run_no: int
    stamp: str
    tables: dict[str, Parts]
    marks: dict = field(default_factory=dict)
    digested: dict[str, Sequence] = field(default_factory=dict)
    summary: dict = field(default_factory=dict)


class Target:
    """A set of versioned tables stored under `location`.

    `schemas` maps table names to DDL, and `times` maps them to the column used to partition by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schemas: Mapping[str, str],
        times: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.schemas = schemas
        self.times = times or {}

    def exists(self) -> bool:
        """Return whether a target has been created at this location."""
        return self.has_run(0)

    def has_run(self, run_no: int) -> bool:
        """Return whether the given run has been committed."""
        return files.exists(self.spark, self._marker(run_no))

    def create_if_absent(self, seed_paths: Mapping[str, str] | None = None) -> "Target":
        """Create the tables if they do not exist.

        `seed_paths` maps table names to initial Parquet data. The data is read in place and never
        modified, so seeding from a large table requires no copy.
        """
        if not self.exists():
            tables = {
                name: {files.qualify_path(self.spark, path): Days().ranges}
                for name, path in (seed_paths or {}).items()
            }
            self.record(Commit(run_no=0, stamp=_utc_now_iso(), tables=tables))
        return self

    def latest(self) -> Commit:
        """Return the latest commit. Run 0 is the creation of the target."""
        # Run numbers are contiguous, so an exponential search finds the last without listing them all.
        run_no, step = 0, 1
        while step:
            if self.has_run(run_no + step):
                run_no, step = run_no + step, step * 2
            else:
                step //= 2
        return self.commit_of(run_no)

    def commit_of(self, run_no: int) -> Commit:
        """Read the manifest of the given run."""
        return Commit(**json.loads(files.read_text(self.spark, self._marker(run_no))))

    def history(self) -> list[Commit]:
        """Return all commits after run 0, oldest first."""
        return [self.commit_of(run_no) for run_no in range(1, self.latest().run_no + 1)]

    def read(self, table: str, days: Days | None = None) -> DataFrame:
        """Read a table as of the latest commit. Pruning by `days` may keep rows from other days."""
        return self.read_parts(table, self.latest().tables.get(table, {}), days)

    def read_written_by(self, table: str, run_no: int) -> DataFrame:
        """Read only the rows written by the given run, without scanning other partitions."""
        before, after = (
            self.commit_of(number).tables.get(table, {})
            for number in (run_no - 1, run_no)
        )
        return self.read_parts(
            table,
            {path: ranges for path, ranges in after.items() if path not in before},
        )

    def read_parts(
        self, table: str, partitions: Parts, days: Days | None = None
    ) -> DataFrame:
        """Read `partitions` with best-effort pruning by `days`. Return an empty DataFrame if none match."""
        paths = [
            path
            for path, ranges in partitions.items()
            if not days or days.overlaps(ranges)
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schemas[table])
        df = self.spark.read.schema(self.schemas[table]).parquet(*paths)
        return days.select(df, self.times[table]) if days else df

    def begin(self, stamp: datetime | None = None) -> "Run":
        """Start a run from the latest commit. `stamp` defaults to the current UTC time."""
        return Run(self, self.latest(), stamp.isoformat() if stamp else _utc_now_iso())

    def compact(self, table: str, order_by: Sequence[Column | str]) -> None:
        """Compact a table's small files by rewriting it sorted by `order_by`."""
        run = self.begin()
        run.replace(table, run.read(table).orderBy(*order_by))
        run.commit()

    def record(self, commit: Commit) -> None:
        """Publish a run's manifest. Raises FileExistsError if another writer committed first."""
        files.create_text(
            self.spark, self._marker(commit.run_no), json.dumps(asdict(commit))
        )

    def _marker(self, run_no: int) -> str:
        return f"{self.location}/runs/{run_no:010d}.json"


class Run:
    """A transaction on a target. Its changes are invisible to other readers until `commit`."""

    def __init__(self, target: Target, base: Commit, stamp: str):
        self.target = target
        self.base = base
        self.stamp = stamp
        self._tables = {
            name: dict(base.tables.get(name, {})) for name in target.schemas
        }
        self._digested = dict(base.digested)

    def read(self, table: str, days: Days | None = None) -> DataFrame:
        """Read a table, including this run's changes. Pruning by `days` may keep rows from other days."""
        return self.target.read_parts(table, self._tables[table], days)

    def is_unwritten(self, table: str, days: Days | None = None) -> bool:
        """Return whether the table has no files (for `days`, if given), without running a Spark job."""
        return not any(map((days or Days()).overlaps, self._tables[table].values()))

    def count_days(self, table: str, df: DataFrame) -> DayCounts | None:
        """Count the rows of `df` per day, or return None if `table` is not partitioned by day."""
        return (
            DayCounts.of(df, self.target.times[table])
            if table in self.target.times
            else None
        )

    def append(
        self, table: str, df: DataFrame, day_counts: DayCounts | None = None
    ) -> DataFrame:
        """Append `df` to a table and return the rows as written.

        Passing `day_counts` for `df`, or for a superset of it, avoids an extra scan.
        """
        output_dir = f"{self.target.location}/{table}/{uuid.uuid4().hex}"
        df = df.to(StructType.fromDDL(self.target.schemas[table]))
        if table in self.target.times and not day_counts:
            df = checkpoint(df)
            day_counts = self.count_days(table, df)
        if day_counts:
            partitions = _write_day_partitions(
                df, self.target.times[table], day_counts, output_dir
            )
        else:
            df.write.parquet(output_dir)
            partitions = {output_dir: Days().ranges}
        self._tables[table] |= partitions
        return self.target.read_parts(table, partitions)

    def discard(self, table: str) -> None:
        """Truncate a table. Its files are retained for readers of earlier commits."""
        self._tables[table] = {}
        self._digested.pop(table, None)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the rows as written."""
        self.discard(table)
        return self.append(table, df, self.count_days(table, df))

    def delete(
        self,
        table: str,
        df: DataFrame,
        key_cols: Sequence[str],
        days: Days | None = None,
    ) -> None:
        """Delete stored rows whose key appears in `df`, searching only `days` if given.

        Key matching is null-safe. Only partitions that contain a match are rewritten.
        """
        if self.is_unwritten(table, days):
            return
        key_struct = F.struct(*key_cols).alias("_key")
        delete_keys = KeySet(df.select(key_struct).distinct())
        matched_df = delete_keys.among(
            self.read(table, days).select(key_struct, "_metadata.file_path")
        )
        matched_dirs = {
            posixpath.dirname(_strip_scheme(unquote(uri)))
            for (uri,) in matched_df.drop("_key").distinct().collect()
        }
        affected_partitions = {
            path: self._tables[table].pop(path)
            for path in list(self._tables[table])
            if _has_files_in(path, matched_dirs)
        }
        if affected_partitions:
            affected_df = self.target.read_parts(table, affected_partitions)
            candidates_df, unmatched_df = delete_keys.split(
                affected_df.select(key_struct, "*")
            )
            retained_df = unmatched_df.unionByName(
                candidates_df.join(delete_keys.hinted, "_key", "anti")
            )
            self.append(table, retained_df, self.count_days(table, affected_df))

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_cols: Sequence[str],
        day_counts: DayCounts | None = None,
    ) -> DataFrame:
        """Upsert `df`, replacing all stored rows with matching keys, and return the rows as written.

        For a table partitioned by day, the key must determine the day.
        """
        if not self.is_unwritten(table, day_counts and day_counts.days):
            df = checkpoint(df)
            day_counts = day_counts or self.count_days(table, df)
            self.delete(table, df, key_cols, day_counts and day_counts.days)
        return self.append(table, df, day_counts)

    def refresh_digest(
        self, digest: str, table: str, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Refresh and return `digest`, a materialized subset of the rows of `table`.

        `reduce_fn` must return the same rows if part of its input has already been reduced, as
        "latest per ship" does. As long as `table` is append-only, only its new files are read.
        """
        partitions = input_partitions = self._tables[table]
        n_processed, processed_hash = self._digested.get(digest, (0, None))
        if processed_hash == _hash_parts(list(partitions)[:n_processed]):
            if n_processed == len(partitions):
                return self.read(digest)
            input_partitions = self._tables[digest] | dict(
                list(partitions.items())[n_processed:]
            )
        refreshed_df = self.replace(
            digest, reduce_fn(self.target.read_parts(table, input_partitions))
        )
        self._digested[digest] = len(partitions), _hash_parts(list(partitions))
        return refreshed_df

    def commit(
        self, summary: Mapping | None = None, marks: Mapping | None = None
    ) -> Commit:
        """Commit all changes atomically. Later runs can read `marks` from `base.marks`."""
        commit = Commit(
            run_no=self.base.run_no + 1,
            stamp=self.stamp,
            tables={**self.base.tables, **self._tables},
            marks={**self.base.marks, **(marks or {})},
            digested=self._digested,
            summary=dict(summary or {}),
        )
        self.target.record(commit)
        return commit


def get_changed_days(table: str, old_commit: Commit, new_commit: Commit) -> Days:
    """Return the days on which a table may differ between two commits, using only their manifests."""
    before = old_commit.tables.get(table, {})
    after = new_commit.tables.get(table, {})
    all_partitions = before | after
    return Days.covering(
        day_range
        for path in before.keys() ^ after.keys()
        for day_range in all_partitions[path]
    )


def _write_day_partitions(
    df: DataFrame, time_col: str, day_counts: DayCounts, output_dir: str
) -> Parts:
    spark = df.sparkSession
    day = day_number(df, time_col)
    dense_days, sparse_days = day_counts.split(
        min(get_max_task_rows(spark), SKEW_SHARE_THRESHOLD * day_counts.total)
    )
    partition_value = F.when(day.isin(dense_days), day.cast("string")).otherwise(
        "other"
    )
    df.withColumn(DAY_PARTITION_COLUMN, partition_value).write.partitionBy(
        DAY_PARTITION_COLUMN
    ).parquet(output_dir)
    ranges = {
        f"{DAY_PARTITION_COLUMN}={day_no}": [(day_no, day_no)] for day_no in dense_days
    }
    ranges[f"{DAY_PARTITION_COLUMN}=other"] = Days.covering(
        sparse_days.ranges, MAX_TRACKED_RANGES
    ).ranges
    return {
        f"{output_dir}/{name}": ranges[name]
        for name in files.list_names(spark, output_dir)
    }


def _strip_scheme(uri: str) -> str:
    """Strip the URI scheme, which Spark formats differently in row metadata and file listings."""
    return uri.partition(":")[2].lstrip("/")


def _has_files_in(partition_path: str, directories: set[str]) -> bool:
    """Return whether a partition has files in any of `directories`. A seed may be a file or a directory tree."""
    path = _strip_scheme(partition_path)
    return posixpath.dirname(path) in directories or any(
        f"{directory}/".startswith(f"{path}/") for directory in directories
    )


def _hash_parts(paths: Sequence[str]) -> str:
    return hashlib.sha256(json.dumps(paths).encode()).hexdigest()


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()
