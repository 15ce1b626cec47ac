"""Rewrite the snapshot archive to erase departed users."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.folders import is_same_path
from lineloom.operators.erasure import find_departed_people, erase_people
from lineloom.operators.snapshots import snapshot_index
from lineloom.plans.concurrency import run_together
from lineloom.plans.staging import short_lived_stages, stage
from lineloom.sinks.outputs import write_table
from lineloom.sources.tables import read_table


class ErasedArchive(NamedTuple):
    """Output tables of an erasure job, read back from storage."""

    rows: DataFrame
    index: DataFrame
    log: DataFrame


def erase_departed_people(
    spark: SparkSession, data_dir: str, output_dir: str, lookback_snapshots: int = 2
) -> ErasedArchive:
    """Copy ``snapshot_rows``, erasing users absent from the latest ``lookback_snapshots`` snapshots.

    Their user nodes, memberships and ownerships are removed; all other data is preserved. ``output_dir`` can be used
    as a data folder for other jobs, and its ``snapshot_rows`` counts the entries ``erased`` from each row. The job
    also writes ``erased_snapshot_index`` and ``erasure_log``, which counts dropped rows and entries per snapshot
    without identifying anyone. The list of departed users is not retained. The input is never modified: retire it
    once the copy is accepted.
    """
    if is_same_path(spark, data_dir, output_dir):
        raise ValueError(
            "The archive cannot be rewritten in place; choose another output folder."
        )
    snapshots = read_table(spark, data_dir, "snapshot_rows")
    with short_lived_stages(spark):
        redacted = erase_people(
            snapshots, stage(find_departed_people(snapshots, lookback_snapshots))
        )
        retained = write_table(
            redacted.where("NOT dropped").drop("dropped"),
            f"{output_dir}/snapshot_rows.parquet",
        )

    output_counts = retained.groupBy("snapshot_ts").agg(
        F.count("*").alias("rows_kept"), F.sum("erased").alias("entries_dropped")
    )
    counts = (
        snapshots.groupBy("snapshot_ts")
        .count()
        .join(output_counts, "snapshot_ts", "left")
        .fillna(0)
    )
    erasure_log = counts.selectExpr(
        "snapshot_ts",
        "rows_kept",
        "count - rows_kept AS rows_dropped",
        "entries_dropped",
    )
    write_tasks = [
        lambda: write_table(
            snapshot_index(retained), f"{output_dir}/erased_snapshot_index"
        ),
        lambda: write_table(erasure_log, f"{output_dir}/erasure_log"),
    ]
    return ErasedArchive(retained, *run_together(spark, write_tasks))
