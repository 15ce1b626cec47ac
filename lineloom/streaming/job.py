"""Base class for streaming jobs.

Responses arrive up to a day late and snapshots arrive out of order. Late data must not be dropped, so there
is no watermark: each micro-batch is merged into stored tables, and late rows correct earlier results. The
merge for batch N reads the table state from before N and writes under N, which makes it idempotent when Spark
replays a batch after a restart.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lineloom.plans.staging import short_lived_stages, stage
from lineloom.sinks.batches import UpsertTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output_dir``."""

    # Checkpoint directory name, so that several jobs can share an output directory.
    name: str
    output_mode = "append"
    # Whether to stage each micro-batch before merging. Unnecessary if the job only writes the batch out once.
    stages_batches = True

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede the merge, such as parsing and deduplication."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all rows merged so far. Safe to call while the stream is running."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger_interval``, it stops after processing the available data."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.output_dir}/checkpoints/{self.name}"
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the result of :meth:`read`."""
        self.start(stream).awaitTermination()
        return self.read()

    def table(
        self,
        name: str,
        schema: str,
        key_columns: Sequence[str],
        lookup_by: Sequence[str] | None = None,
    ) -> UpsertTable:
        """Return an upsert table stored under this job's output directory."""
        return UpsertTable(
            self.spark,
            f"{self.output_dir}/{name}",
            schema,
            key_columns,
            lookup_by=lookup_by,
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging executes the streaming plan exactly once. It also moves the batch to the job's own session, where
        # adaptive query execution (AQE) can handle skewed keys; AQE is disabled in a stateful stream's session.
        with short_lived_stages(self.spark):
            self.merge(
                stage(batch_df, reader=self.spark) if self.stages_batches else batch_df,
                batch_id,
            )
