"""Readers for the input tables, stored as ``<data_dir>/<table>.parquet`` (one file or a folder of files)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.folders import is_file
from lineloom.functions.links import unquote_id
from lineloom.schemas import TABLE_SCHEMAS

# Streams process a backlog in micro-batches of about this size, so an interruption loses at most one batch of work.
BATCH_BYTES = 256 << 30


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def unquote_ids(rows: DataFrame) -> DataFrame:
    """Strip the literal quotes around the ids of legacy archive rows."""
    return rows.withColumn("id", unquote_id(F.col("id")))


def read_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``snapshot_rows`` table with unquoted ids, as the snapshot operators expect."""
    return unquote_ids(read_table(spark, data_dir, "snapshot_rows"))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, limited to ``files_per_batch`` files or :data:`BATCH_BYTES` per micro-batch."""
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", BATCH_BYTES)
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(*rate_limit)
    path = f"{data_dir}/{table}.parquet"
    # A file stream requires a folder or a glob, so a single file is passed as a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{table}[.]parquet" if is_file(spark, path) else path
    )


def read_folders(
    spark: SparkSession,
    folders: Sequence[str],
    schema: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the given folders into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
        )
    return spark.read.load(list(folders), format=file_format, schema=schema)
