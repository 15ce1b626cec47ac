"""Write helpers that only overwrite the output of an earlier run.

Before its first write, an output is registered with a marker in a hidden sibling ``.lineloom`` folder. A non-empty
path without a marker is rejected, so a mistyped path cannot cause data loss. The marker is stored outside the
output so that it survives an interrupted rerun.
"""

import posixpath
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from lineloom.folders import exists, list_names, make_folder

SUCCESS_MARKER = "_SUCCESS"


def _get_metadata_path(path: str) -> str:
    parent, name = posixpath.split(path)
    return posixpath.join(parent, ".lineloom", quote(name, safe=""))


def claim(spark: SparkSession, path: str) -> None:
    """Register ``path`` as an output, or raise ``FileExistsError`` if it contains unregistered data."""
    path = path.rstrip("/")
    if exists(spark, _get_metadata_path(path)):
        return
    parent, name = posixpath.split(path)
    if any(list_names(spark, path)) and not (
        "=" in name and exists(spark, _get_metadata_path(parent))
    ):
        raise FileExistsError(
            f"{path} is not the output of an earlier run. To replace it anyway, make {_get_metadata_path(path)}."
        )
    make_folder(spark, _get_metadata_path(path))


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites earlier output at ``path`` and writes a success marker on completion."""
    claim(rows.sparkSession, path)
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write the rows as Parquet, overwriting earlier output, and return a DataFrame that reads them back."""
    create_overwrite_writer(rows, path).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitions(
    rows: DataFrame, path: str, *partition_columns: str, compression: str | None = None
) -> set[str]:
    """Overwrite only the partitions present in ``rows``. Return the distinct values of the first partition column."""
    claim(rows.sparkSession, path)
    observation = Observation()
    writer = rows.observe(
        observation, F.collect_set(partition_columns[0]).alias("values")
    ).write
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path, compression=compression)
    return set(observation.get["values"])


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_column: str,
    partition_values: Iterable[str],
    compression: str | None = None,
) -> None:
    """Overwrite the given partitions, writing an empty partition for each value that has no rows."""
    for value in set(partition_values) - write_partitions(
        rows, path, partition_column, compression=compression
    ):
        write_table(
            rows.drop(partition_column).limit(0), f"{path}/{partition_column}={value}"
        )
