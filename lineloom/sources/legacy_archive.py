"""Reader for legacy snapshot folders: Windows-1250 CSV named by UTC minute, such as ``2024-02-22 06:00.csv``."""

import csv
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.folders import list_names
from lineloom.functions.codepage import BYTE_ENCODING, from_cp1250_bytes
from lineloom.functions.connections import parse_legacy_details
from lineloom.functions.json_text import evaluate_once
from lineloom.functions.stamps import parse_minute_stamp, minute_stamp_to_datetime
from lineloom.operators.connections import with_connection_key
from lineloom.schemas import (
    NODE_KEY_COLUMNS,
    SNAPSHOT_SCHEMA,
    SOURCE_TYPE_SUFFIX,
    STYLED_NODE_COLUMNS,
    build_string_schema,
)
from lineloom.sources.csv_files import CsvFiles
from lineloom.sources.tables import read_folders, unquote_ids

_SNAPSHOT_NAME_PATTERN = r".*/(\d{4}-\d\d-\d\d%20\d\d(?::|%3A)\d\d\.csv)"
_STRICT_CSV_OPTIONS = {"escape": '"', "mode": "FAILFAST"}


def list_archive(spark: SparkSession, folder: str) -> dict[datetime, str]:
    """Map each snapshot's timestamp to its path, which may be a file or a folder. Non-matching names are ignored."""
    names = [name for name in list_names(spark, folder) if name.endswith(".csv")]
    timestamps = {
        name: minute_stamp_to_datetime(name.removesuffix(".csv")) for name in names
    }
    return {
        timestamp: f"{folder}/{name}"
        for name, timestamp in timestamps.items()
        if timestamp
    }


def migrate_legacy_source_ids(rows: DataFrame) -> DataFrame:
    """Convert the source ids of legacy rows to the current format.

    Without this, the first comparison with a newly published snapshot shows every source as removed and added.
    """
    details = F.when(
        F.col("type").endswith(SOURCE_TYPE_SUFFIX), parse_legacy_details(F.col("id"))
    )
    keyed_rows = with_connection_key(rows.withColumn("connection_details", details))
    return keyed_rows.withColumn(
        "id", F.nvl2("connection_details", "source", "id")
    ).select(*rows.columns)


def _extract_snapshot_name() -> Column:
    return F.url_decode(F.regexp_extract("file", _SNAPSHOT_NAME_PATTERN, 1))


def _validate_headers(files: CsvFiles, paths: Sequence[str]) -> set[str]:
    """Return the distinct headers. Raise ``ValueError`` if a snapshot is empty, truncated or missing a key column."""
    column_names = F.split(F.replace("header", F.lit('"')), ",")
    valid_header = F.when(
        F.size(F.array_except(F.lit(list(NODE_KEY_COLUMNS)), column_names)) == 0,
        F.col("header"),
    )
    header_rows = (
        files.headers()
        .select(_extract_snapshot_name(), valid_header, "complete")
        .distinct()
        .collect()
    )
    for name, header, is_complete in header_rows:
        if header is None:
            raise ValueError(
                f"{name} is not a snapshot: its header lacks 'id' or 'type'."
            )
        if not is_complete:
            raise ValueError(
                f"{name} is cut off or damaged: it ends inside a quoted value."
            )
    non_empty_snapshots = {name for name, _, _ in header_rows}
    for path in paths:
        if path.rpartition("/")[2] not in non_empty_snapshots:
            raise ValueError(
                f"{path} is empty, and would look like the removal of every node."
            )
    return {header for _, header, _ in header_rows}


def _cells(header: str) -> Column:
    """Parse ``record`` into a node struct for rows with this header. A field count mismatch fails the read."""
    column_names = next(csv.reader([header]))
    parsed_record = F.from_csv(
        from_cp1250_bytes(F.col("record")),
        build_string_schema(range(len(column_names))),
        _STRICT_CSV_OPTIONS,
    )

    def to_node_struct(parsed: Column) -> Column:
        fields = {name: parsed[str(index)] for index, name in enumerate(column_names)}
        return F.struct(
            *(
                fields.get(name, F.lit(None).cast("string")).alias(name)
                for name in STYLED_NODE_COLUMNS
            )
        )

    return F.when(
        F.col("header") == header, evaluate_once(parsed_record, to_node_struct)
    )


def read_archive(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given snapshots, adding ``snapshot_ts`` and unquoting ids. Large files are split across tasks.

    Column order differs between files, so fields are mapped by each file's header. Missing columns and empty
    fields are null. A file that is empty, truncated or not a snapshot raises ``ValueError``.
    """
    if not paths:
        return read_folders(spark, [], SNAPSHOT_SCHEMA)
    files = CsvFiles(spark, paths, BYTE_ENCODING)
    node = F.coalesce(*map(_cells, sorted(_validate_headers(files, paths))))
    snapshot_ts = parse_minute_stamp(_extract_snapshot_name()).alias("snapshot_ts")
    return unquote_ids(
        files.records(snapshot_ts).select("snapshot_ts", F.inline(F.array(node)))
    )
