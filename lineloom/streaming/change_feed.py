"""Streaming change feed between consecutive snapshots."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.folders import exists, list_names
from lineloom.functions.stamps import snapshot_id, snapshot_id_of, time_of_snapshot_id
from lineloom.operators.snapshots import (
    NODE_CHANGE_COLUMNS,
    compare_snapshots,
    consecutive_pairs,
    get_pair_times,
)
from lineloom.schemas import SNAPSHOT_SCHEMA, STYLED_NODE_COLUMNS, build_string_schema
from lineloom.sinks.outputs import replace_partitions, write_partitions
from lineloom.sources.tables import read_folders
from lineloom.streaming.job import StreamJob

_PARTITION_COLUMN = "snapshot_id"
_CHANGE_SCHEMA = f"snapshot_ts timestamp, previous_ts timestamp, {build_string_schema(NODE_CHANGE_COLUMNS)}"


class ChangeFeed(StreamJob):
    """Writes each snapshot's diff against the previous snapshot to ``changes/snapshot_id=<id>``.

    Incoming rows are partitioned by snapshot. Each micro-batch recomputes only the diffs involving its snapshots
    and reads only the partitions they need, so a late snapshot also corrects the next snapshot's diff.
    """

    name = "change-feed"
    stages_batches = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("snapshot_ts", *STYLED_NODE_COLUMNS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_expr = snapshot_id(F.col("snapshot_ts"))
        incoming = batch_df.withColumns(
            {_PARTITION_COLUMN: partition_expr, "batch": F.lit(batch_id)}
        )
        affected_times = set(
            map(
                time_of_snapshot_id,
                write_partitions(incoming, self._arrivals, _PARTITION_COLUMN, "batch"),
            )
        )
        pairs = [
            pair
            for pair in consecutive_pairs(self._arrived_times())
            if affected_times.intersection(pair)
        ]
        if pairs:
            changes = compare_snapshots(
                self._arrived_rows(get_pair_times(pairs)), pairs
            )
            changes = changes.drop("node").withColumn(_PARTITION_COLUMN, partition_expr)
            replace_partitions(
                changes,
                self._changes,
                _PARTITION_COLUMN,
                [snapshot_id_of(pair.latest) for pair in pairs],
            )

    def read(self) -> DataFrame:
        paths = [self._changes] if exists(self.spark, self._changes) else []
        return read_folders(self.spark, paths, _CHANGE_SCHEMA).drop(_PARTITION_COLUMN)

    @property
    def _arrivals(self) -> str:
        return f"{self.output_dir}/arrivals"

    @property
    def _changes(self) -> str:
        return f"{self.output_dir}/changes"

    def _arrived_times(self) -> list[datetime]:
        partition_specs = (
            name.partition("=") for name in list_names(self.spark, self._arrivals)
        )
        return [
            time_of_snapshot_id(value)
            for column, _, value in partition_specs
            if column == _PARTITION_COLUMN
        ]

    def _arrived_rows(self, snapshot_times: Iterable[datetime]) -> DataFrame:
        paths = [
            f"{self._arrivals}/{_PARTITION_COLUMN}={snapshot_id_of(ts)}"
            for ts in snapshot_times
        ]
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )
