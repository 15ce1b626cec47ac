"""File and directory utilities for any file system that Spark supports."""

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from lineloom.session import session_setting

# Reader and writer options that disable the hidden checksum sidecar files. They affect only
# locally mounted file systems; HDFS and object stores manage their own checksums.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path if Spark resolves ``path`` to a locally mounted file system, otherwise ``None``."""
    fs, jvm_path = hadoop_path(spark, path)
    uri = fs.makeQualified(jvm_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a regular file."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def list_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names of a directory's entries in arbitrary order, or nothing if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if fs.exists(jvm_path):
        for status in fs.listStatus(jvm_path):
            yield status.getPath().getName()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Check whether two paths refer to the same location after normalizing them and resolving symlinks."""

    def canonicalize_path(path: str) -> str:
        fs, jvm_path = hadoop_path(spark, path)
        uri = fs.makeQualified(jvm_path).toUri()
        return (
            os.path.realpath(uri.getPath())
            if uri.getScheme() == "file"
            else uri.toString()
        )

    return canonicalize_path(first_path) == canonicalize_path(second_path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap partition discovery at one task per core, to avoid one task per small directory."""
    num_tasks = min(
        int(spark.conf.get(_LISTING_TASKS)), spark.sparkContext.defaultParallelism
    )
    return session_setting(spark, _LISTING_TASKS, str(num_tasks))
