"""Per-run outputs, and completion markers that track which runs are up to date.

A run's ``load`` is the id of the latest batch of responses that affects it. Outputs are marked with the load
they were built from, so a later batch makes only the affected runs pending again.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.folders import exists, make_folder
from lineloom.functions.stamps import snapshot_id, snapshot_id_of
from lineloom.operators.snapshots import (
    compare_snapshots,
    consecutive_pairs,
    get_pair_times,
)
from lineloom.plans.staging import short_lived_stages
from lineloom.schemas import NODE_KEY_COLUMNS, NODE_VALUE_COLUMNS
from lineloom.sinks.change_reports import ChangeReportStore
from lineloom.sinks.outputs import replace_partitions
from lineloom.sinks.snapshots import SnapshotStore
from lineloom.sources.tables import read_folders

# Number of backlogged crawls built per query plan. This also caps the work lost to an interruption.
_RUNS_PER_BATCH = 8


def batch_runs(runs: list[datetime]) -> list[list[datetime]]:
    """Split a backlog of runs into batches that are built together."""
    return [
        runs[start : start + _RUNS_PER_BATCH]
        for start in range(0, len(runs), _RUNS_PER_BATCH)
    ]


class RunCompletionMarkers:
    """Tracks completed runs with one empty marker folder per run and load id."""

    def __init__(
        self, spark: SparkSession, folder: str, load_ids: Mapping[datetime, int]
    ):
        self._spark = spark
        self._paths = {
            run: f"{folder}/{snapshot_id_of(run)}/load={load}"
            for run, load in load_ids.items()
        }

    def __contains__(self, run: datetime) -> bool:
        return exists(self._spark, self._paths[run])

    def add(self, *runs: datetime) -> None:
        """Mark runs as complete. Call this once all of their outputs are written."""
        for run in runs:
            make_folder(self._spark, self._paths[run])


class RunTable:
    """A Parquet table of rows with a ``crawl_ts``, partitioned by run under ``<path>/snapshot_id=<id>``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def replace(
        self, rows: DataFrame, runs: Sequence[datetime], sort_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions of the given runs, emptying those that have no rows.

        Sorting enables data skipping for filters on the first ``sort_by`` column.
        """
        rows = rows.select(
            *self.read([]).columns, snapshot_id(F.col("crawl_ts")).alias("snapshot_id")
        )
        sorted_rows = rows.orderBy("snapshot_id", *sort_by) if sort_by else rows
        replace_partitions(
            sorted_rows, self._path, "snapshot_id", map(snapshot_id_of, runs)
        )

    def read(self, runs: Sequence[datetime]) -> DataFrame:
        """Read the rows of the given runs."""
        folders = [f"{self._path}/snapshot_id={snapshot_id_of(run)}" for run in runs]
        return read_folders(self._spark, folders, self._schema)


class RunArchive:
    """Stores a snapshot of each run and a report of its changes since the previous snapshot.

    ``pending`` lists the first run that is missing either output or is stale for its load, and all later runs.
    """

    def __init__(
        self, spark: SparkSession, root: str, load_ids: Mapping[datetime, int]
    ):
        self._spark = spark
        self._store = SnapshotStore(spark, root)
        self._reports = ChangeReportStore(spark, root)
        self._marks = RunCompletionMarkers(spark, f"{root}/finished_runs", load_ids)
        stored_runs = set(self._store.times())
        self._pairs = {
            pair.latest: pair
            for pair in consecutive_pairs(stored_runs.union(load_ids))
            if pair.latest in load_ids
        }

        def is_complete(run: datetime) -> bool:
            report_done = run not in self._pairs or self._reports.has(self._pairs[run])
            return run in stored_runs and run in self._marks and report_done

        self.pending = list(dropwhile(is_complete, load_ids))

    def publish(self, build_nodes: Callable[[list[datetime]], DataFrame]) -> None:
        """Write the pending runs. ``build_nodes`` returns the nodes of a batch of runs, tagged with ``snapshot_ts``."""
        for batch in batch_runs(self.pending):
            with short_lived_stages(self._spark):
                self._store.write_many(build_nodes(batch), batch)
            if batch[0] not in self._pairs:
                self._marks.add(batch[0])
            if pairs := [self._pairs[run] for run in batch if run in self._pairs]:
                # All pairs reuse the partitioning by node key, so a row is shuffled once even if it is in two pairs.
                rows = self._store.read(get_pair_times(pairs)).repartition(
                    *NODE_KEY_COLUMNS
                )
                changes = compare_snapshots(
                    rows, pairs, NODE_VALUE_COLUMNS, detect_columns=False
                )
                self._reports.write_many(
                    changes, pairs, after_each=lambda pair: self._marks.add(pair.latest)
                )
        self.pending = []

    def changes(self, runs: Sequence[datetime] | None = None) -> DataFrame:
        """Read the changes reported for the given runs (all runs by default)."""
        return self._reports.read(
            [pair for run, pair in self._pairs.items() if runs is None or run in runs]
        )
