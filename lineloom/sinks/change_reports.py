"""Change reports in JSON Lines format, one report per snapshot pair."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.folders import exists
from lineloom.functions.stamps import format_comparison_folder, format_comparison_label
from lineloom.operators.snapshots import SnapshotPair, filter_snapshots
from lineloom.plans.staging import short_lived_stages, stage
from lineloom.schemas import NODE_VALUE_COLUMNS, STYLE_COLUMNS, build_string_schema
from lineloom.sinks.outputs import SUCCESS_MARKER, create_overwrite_writer
from lineloom.sources.tables import read_folders

REPORT_SCHEMA = (
    "label string, snapshot_ts timestamp, previous_ts timestamp, change string, type string, id string, "
    "column_name string, old_value string, new_value string, "
    f"node struct<{build_string_schema([*NODE_VALUE_COLUMNS, *STYLE_COLUMNS])}>"
)

_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class ChangeReportStore:
    """Reports under ``<root>/change_reports/snapshot_id=<id>/comparison=<latest> VS <previous>``.

    Each line is one change, labelled like its folder. For an added or removed node, ``node`` holds all of
    its values.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = f"{root}/change_reports"

    def path(self, pair: SnapshotPair) -> str:
        """Return the path of the pair's report."""
        return f"{self._root}/{format_comparison_folder(pair.latest, pair.previous)}"

    def has(self, pair: SnapshotPair) -> bool:
        """Return whether the pair's report has a success marker."""
        return exists(self._spark, f"{self.path(pair)}/{SUCCESS_MARKER}")

    def write(self, changes: DataFrame, pair: SnapshotPair) -> None:
        """Write or overwrite the pair's report. If nothing changed, an empty report is written to record that."""
        path = self.path(pair)
        labelled = changes.select(
            F.lit(format_comparison_label(pair.latest, pair.previous)).alias("label"),
            "*",
        )
        writer = create_overwrite_writer(labelled, path).option("timeZone", "UTC")
        writer.json(
            path, ignoreNullFields=False, timestampFormat=_MICROSECOND_TIMESTAMP_FORMAT
        )

    def write_many(
        self,
        changes: DataFrame,
        pairs: Sequence[SnapshotPair],
        after_each: Callable[[SnapshotPair], None] | None = None,
    ) -> None:
        """Call :meth:`write` for each pair in the given order, computing ``changes`` only once."""
        with short_lived_stages(self._spark):
            changes = stage(changes) if len(pairs) > 1 else changes
            for pair in pairs:
                self.write(filter_snapshots(changes, [pair.latest]), pair)
                if after_each:
                    after_each(pair)

    def read(self, pairs: Sequence[SnapshotPair]) -> DataFrame:
        """Read the changes reported for the given pairs."""
        return read_folders(
            self._spark, [self.path(pair) for pair in pairs], REPORT_SCHEMA, "json"
        )
