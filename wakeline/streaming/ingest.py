"""Ordered, exactly-once ingestion of deliveries from an inbox directory."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import schemas
from wakeline.load.feed import SILVER, Feed
from wakeline.load.runner import run_load
from wakeline.load.vessels import cast_reports
from wakeline.operators.joins import Lookup
from wakeline.sources import files
from wakeline.sources.tables import create_literal_df, stream_files
from wakeline.sources.target import Target
from wakeline.streaming.live import follow

DELIVERY = "delivery"


class Ingest:
    """Loads each `batch_no=<n>` directory of Parquet reports that is moved into `inbox`.

    Ingestion is idempotent: a delivery's batch number and content hash are recorded in the commit
    that publishes it, so it is skipped when replayed after a crash, a lost checkpoint or a duplicate
    send. Different content under an existing batch number is still loaded.
    To avoid keeping a list of all deliveries, each load attempt first records its run number in a
    directory named after the delivery.
    """

    def __init__(self, inbox: str, target: Target, feed: Feed):
        self.inbox = inbox
        self.target = target
        self.feed = feed

    def start(self, **trigger) -> StreamingQuery:
        """Start streaming from the inbox. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        stream_df = stream_files(
            self.target.spark, self.inbox, schemas.DELIVERED_REPORTS
        )
        return follow(
            stream_df,
            self.target,
            lambda batch_df, _: self.load_deliveries(batch_df),
            trigger,
        )

    def catch_up(self) -> None:
        """Load all available deliveries, then stop."""
        self.start(availableNow=True).awaitTermination()

    def load_deliveries(self, df: DataFrame) -> None:
        """Load each new delivery in `df` in a separate run, in ascending `batch_no` order."""
        hash_expr = F.sum(
            F.xxhash64(*schemas.REPORT_COLUMNS).cast("decimal(38,0)")
        ).cast("string")
        for batch_no, content_hash in sorted(
            df.groupBy("batch_no").agg(hash_expr).collect()
        ):
            delivery_id = f"{batch_no}_{content_hash}"
            if not self._is_loaded(delivery_id):
                metadata = {
                    "name": delivery_id,
                    "batch_no": batch_no,
                    "run_no": self._announce(delivery_id),
                }
                delivery_df = cast_reports(df.filter(F.col("batch_no") == batch_no))
                run_load(
                    delivery_df, self.target, self.feed, marks={DELIVERY: metadata}
                )

    def published(self) -> DataFrame:
        """Return the silver rows whose publish timestamp matches a delivery, with that delivery's `batch_no`."""
        delivery_rows = []
        for run_no in range(1, self.target.latest().run_no + 1):
            commit = self.target.commit_of(run_no)
            if commit.marks.get(DELIVERY, {}).get("run_no") == run_no:
                delivery_rows.append(
                    (
                        datetime.fromisoformat(commit.stamp),
                        commit.marks[DELIVERY]["batch_no"],
                    )
                )
        deliveries_df = create_literal_df(
            self.target.spark,
            delivery_rows,
            "elt_published_at TIMESTAMP_NTZ, batch_no INT",
        )
        seed_partitions, partitions = (
            commit.tables.get(SILVER, {})
            for commit in (self.target.commit_of(0), self.target.latest())
        )
        written_df = self.target.read_parts(
            SILVER,
            {
                path: partitions[path]
                for path in partitions.keys() - seed_partitions.keys()
            },
        )
        return Lookup(deliveries_df, ["elt_published_at"]).join(written_df)

    def _is_loaded(self, delivery_id: str) -> bool:
        attempted_runs = map(
            int, files.list_names(self.target.spark, self._attempts(delivery_id))
        )
        commits = map(
            self.target.commit_of, filter(self.target.has_run, attempted_runs)
        )
        return any(
            commit.marks.get(DELIVERY, {}).get("name") == delivery_id
            for commit in commits
        )

    def _announce(self, delivery_id: str) -> int:
        """Record a load attempt under the next run number and return that number."""
        run_no = self.target.latest().run_no + 1
        if not files.exists(
            self.target.spark, attempt_path := f"{self._attempts(delivery_id)}/{run_no}"
        ):
            files.create_text(self.target.spark, attempt_path, "")
        return run_no

    def _attempts(self, delivery_id: str) -> str:
        return f"{self.target.location}/deliveries/{delivery_id}"


def split_into_deliveries(reports_df: DataFrame, output_dir: str) -> list[str]:
    """Write reports partitioned by `batch_no` and return the directory names in batch order."""
    reports_df.write.partitionBy("batch_no").parquet(output_dir)
    names = files.list_names(reports_df.sparkSession, output_dir)
    return sorted(names, key=lambda name: int(name.partition("=")[2]))
