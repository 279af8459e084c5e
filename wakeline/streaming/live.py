"""Shared live table logic for applying each micro-batch to a target exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.sources.target import Run, Target

LAST_BATCH_KEY = "last_micro_batch"


def follow(
    stream_df: DataFrame,
    target: Target,
    on_batch: Callable[[DataFrame, int], None],
    trigger: Mapping[str, object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, storing its checkpoint inside the target to keep the two in sync."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.option("checkpointLocation", f"{target.location}/progress").start()


class LiveTable(ABC):
    """A table under `location` that is updated from a stream and resumes from its checkpoint.

    Spark's checkpoint tracks the source offsets. Each micro-batch ID is committed atomically with
    its changes, so a batch replayed after a crash is not applied twice.
    """

    schemas: Mapping[str, str]
    times: Mapping[str, str] | None = None
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.target = Target(
            spark, location, self.schemas, self.times
        ).create_if_absent()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply(self, run: Run, batch_df: DataFrame) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start processing `stream_df`. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        return follow(
            self.prepare(stream_df),
            self.target,
            self.apply_once,
            trigger,
            self.output_mode,
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch unless it has already been committed."""
        run = self.target.begin()
        if batch_id <= run.base.marks.get(LAST_BATCH_KEY, -1):
            # Spark's state store only advances if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.apply(run, batch_df)
        run.commit(marks={LAST_BATCH_KEY: batch_id})
