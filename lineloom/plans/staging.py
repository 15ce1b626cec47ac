"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A staged table is computed once, survives executor loss and truncates the query plan, which keeps it from growing
in loops. Its size is then known rather than estimated, so Spark broadcasts it only if it is actually small.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lineloom.folders import hadoop_path
from lineloom.plans.concurrency import run_together
from lineloom.session import session_setting

# Without this setting, a finished query's shuffle files remain until the JVM garbage-collects its plan.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_stage_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_stages", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lineloom-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under a per-application folder that is created on first use and deleted on exit."""
    checkpoint_folder = get_checkpoint_folder(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
    if cache_key not in _application_folders:
        app_folder = f"{checkpoint_folder}/lineloom-{uuid4().hex}"
        file_system, path = hadoop_path(spark, app_folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders[cache_key] = app_folder
    return f"{_application_folders[cache_key]}/{prefix}-{uuid4().hex}"


def _new_stage_folder(spark: SparkSession) -> str:
    folder = new_work_folder(spark, "stage")
    if (folders := _temporary_stage_folders.get()) is not None:
        folders.append(folder)
    return folder


def _remove_stage(spark: SparkSession, folder: str) -> None:
    file_system, path = hadoop_path(spark, folder)
    file_system.delete(path, True)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Delete tables staged inside this context on exit, so that they do not accumulate in long-running jobs.

    Yields a function that returns the number of tables staged so far.
    """
    folders: list[str] = []
    token = _temporary_stage_folders.set(folders)
    try:
        yield lambda: len(folders)
    finally:
        _temporary_stage_folders.reset(token)
        for folder in folders:
            _remove_stage(spark, folder)


def _write(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(folder, partitionBy=partition_by, compression=compression)


def _read_staged(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    staged = spark.read.schema(rows.schema).parquet(folder)
    _staged_folders[staged] = folder
    return staged


def release_staged(*tables: DataFrame) -> None:
    """Delete staged tables that will not be read again. Tables not staged by this module are ignored."""
    for table in tables:
        if folder := _staged_folders.pop(table, None):
            _remove_stage(table.sparkSession, folder)


def stage(
    rows: DataFrame, partition_by: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write the rows to a work folder as Parquet and read them back, using the ``reader`` session if given."""
    spark = reader or rows.sparkSession
    folder = _new_stage_folder(spark)
    _write(rows, folder, partition_by)
    return _read_staged(spark, rows, folder)


def stage_compactly(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Stage with Zstandard, which compresses wide rows of ids and text much better than the default codec."""
    folder = _new_stage_folder(rows.sparkSession)
    _write(rows, folder, partition_by, compression="zstd")
    return _read_staged(rows.sparkSession, rows, folder)


def stage_concurrently(*tables: DataFrame) -> list[DataFrame]:
    """Run :func:`stage` on independent tables concurrently."""
    return run_together(
        tables[0].sparkSession, [partial(stage, table) for table in tables]
    )


def stage_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build``, then delete its intermediate staged tables and shuffle files."""
    folder = _new_stage_folder(spark)
    with short_lived_stages(spark), session_setting(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        rows = build()
        _write(rows, folder)
    return _read_staged(spark, rows, folder)


def stage_and_measure(
    rows: DataFrame,
    metric: Column,
    partition_by: str | None = None,
    compactly: bool = False,
):
    """Run :func:`stage` or :func:`stage_compactly` and return the table with a metric observed during the write."""
    observation = Observation()
    stage_fn = stage_compactly if compactly else stage
    return (
        stage_fn(rows.observe(observation, metric.alias("value")), partition_by),
        observation.get["value"],
    )


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`stage` and return the table with its row count."""
    return stage_and_measure(rows, F.count("*"))


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until no row of its result has ``changed`` set.

    Each iteration stages its result and deletes the previous one, so storage use does not grow with the
    number of iterations.
    """
    state, changed_count = stage_and_measure(step(state), F.count_if("changed"))
    while changed_count:
        previous_state = state
        state, changed_count = stage_and_measure(step(state), F.count_if("changed"))
        release_staged(previous_state)
    return state.drop("changed")
