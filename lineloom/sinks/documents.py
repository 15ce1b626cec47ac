"""Writers for the lineage text exports: relationship CSV and diagram import text.

A document is a folder of sorted, range-partitioned part files, which balances the write across tasks.
Concatenating them in name order gives the full document. A document small enough to draw is a single file.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.folders import WITHOUT_CHECKSUM_FILES, resolve_local_path
from lineloom.functions.codepage import BYTE_ENCODING, fits_cp1250, to_cp1250_bytes
from lineloom.functions.placement import BUCKET, BUCKETS, document_bucket
from lineloom.functions.rendering import (
    DIRECTIVES,
    POSITION_COLUMNS,
    POSITION_DIRECTIVES,
    csv_record,
    diagram_line,
)
from lineloom.plans.concurrency import run_together
from lineloom.plans.joins import anti_join, semi_join, union_all
from lineloom.plans.staging import short_lived_stages, stage, stage_and_measure
from lineloom.schemas import NODE_SORT_COLUMNS, STYLED_NODE_COLUMNS
from lineloom.session import session_setting
from lineloom.sinks.many_documents import stored_by_tasks
from lineloom.sinks.outputs import create_overwrite_writer
from lineloom.sinks.single_files import write_single_file

MAX_NODES_PER_PART = 500_000

_DOCUMENTS_PER_TASK = 2000
# Hashing this many document groups per task keeps the tasks roughly balanced.
_GROUPS_PER_TASK = 16

# Standard CSV: quotes are doubled, surrounding whitespace is preserved, and an empty string is an empty field.
_CSV_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Each task commits its own files, so the job commit does not have to traverse one folder per workspace. A retried
# task rewrites the same files, and the success marker is still written last.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Lets AQE coalesce the range partitions of a small document into one even though they are cached.
_CACHE_PARTITIONING_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
# Ids and link lists have high cardinality, so attempting dictionary encoding only adds overhead.
_CACHE_COMPRESSION_CONF = "spark.sql.inMemoryColumnarStorage.compressed"


def sort_nodes(nodes: DataFrame) -> DataFrame:
    """Sort nodes into document order, so successive exports can be diffed under version control."""
    return nodes.orderBy(*NODE_SORT_COLUMNS)


def write_csv(
    rows: DataFrame,
    path: str,
    cp1250: bool = False,
    compress: bool = False,
    header: bool = True,
) -> None:
    """Write string columns as CSV, preserving order. ``header`` adds a header row to every part file.

    With ``cp1250``, a character outside that code page fails the write instead of being substituted.
    """
    if cp1250:
        encoding_error = F.raise_error("A value does not fit Windows-1250.")
        rows = rows.withColumns(
            {
                name: F.when(fits_cp1250(name), to_cp1250_bytes(rows[name])).otherwise(
                    encoding_error
                )
                for name in rows.columns
            }
        )
    encoding = BYTE_ENCODING if cp1250 else "UTF-8"
    compression = "gzip" if compress else "none"
    create_overwrite_writer(rows, path).csv(
        path, header=header, encoding=encoding, compression=compression, **_CSV_DIALECT
    )


def _build_unsorted_rows(
    styled: DataFrame,
    columns: Sequence[str],
    directives: Sequence[str],
    documents: DataFrame,
) -> DataFrame:
    """Union the node rows with each document's directive and header rows, whose text is in ``opening``."""
    preamble_lines = F.lit([*directives, ",".join(columns)])
    preamble = documents.select(
        *documents.columns, F.posexplode(preamble_lines).alias("section", "opening")
    )
    header_values = {
        column: F.when(F.col("section") == len(directives), column)
        for column in columns
    }
    nodes = styled.select(
        *documents.columns, *(F.col(column).cast("string") for column in columns)
    )
    return union_all(
        [
            preamble.withColumns(header_values),
            nodes.withColumn("section", F.lit(len(directives) + 1)),
        ]
    )


def _get_node_sort_keys(columns: Sequence[str]) -> list[Column | str]:
    return [
        *NODE_SORT_COLUMNS,
        diagram_line([column for column in columns if column not in NODE_SORT_COLUMNS]),
    ]


def _get_line_sort_keys(columns: Sequence[str]) -> list[Column | str]:
    return ["section", *_get_node_sort_keys(columns)]


def _build_document_rows(
    styled: DataFrame, columns: Sequence[str], directives: Sequence[str]
) -> DataFrame:
    """Build the sorted rows of a single document."""
    single_document = styled.sparkSession.range(1, numPartitions=1).select()
    return _build_unsorted_rows(styled, columns, directives, single_document).orderBy(
        *_get_line_sort_keys(columns)
    )


def _build_partitioned_document_rows(
    styled: DataFrame,
    columns: Sequence[str],
    directives: Sequence[str],
    per: str,
    nodes_per_part: int,
) -> DataFrame:
    """Build the rows of one document per value of ``per``, sorted within each document.

    Documents of up to ``nodes_per_part`` nodes are hash-partitioned without being split, with the task count scaled
    to both file and row counts. Only larger documents are range-partitioned, into parts of about that size.
    """
    styled = styled.withColumn(per, F.coalesce(F.col(per).cast("string"), F.lit("")))
    node_count = F.col("count")
    metrics_expr = F.array(
        F.count("*"),
        F.sum(node_count),
        F.sum(F.when(node_count > nodes_per_part, node_count)),
    )
    document_sizes, metrics = stage_and_measure(
        styled.groupBy(per).count(), metrics_expr
    )
    n_documents, n_nodes, n_large_doc_nodes = (metric or 0 for metric in metrics)

    rows = _build_unsorted_rows(styled, columns, directives, document_sizes.select(per))
    rows = rows.withColumn(BUCKET, document_bucket(F.col(per)))
    sort_keys = [BUCKET, per, *_get_line_sort_keys(columns)]
    n_cores = styled.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        min(n_documents, n_cores),
        n_documents // _DOCUMENTS_PER_TASK,
        (n_nodes - n_large_doc_nodes) // nodes_per_part,
    )
    partition_keys = BUCKET, F.pmod(
        F.xxhash64(per), 1 + _GROUPS_PER_TASK * n_tasks // BUCKETS
    )
    if not n_large_doc_nodes:
        return rows.repartition(n_tasks, *partition_keys).sortWithinPartitions(
            *sort_keys
        )
    large_docs = stage(document_sizes.where(node_count > nodes_per_part).select(per))
    large_doc_rows = semi_join(rows, large_docs).repartitionByRange(
        -(-n_large_doc_nodes // nodes_per_part), *sort_keys
    )
    return (
        anti_join(rows, large_docs)
        .repartition(n_tasks, *partition_keys)
        .union(large_doc_rows)
        .sortWithinPartitions(*sort_keys)
    )


def _write_lines(
    rows: DataFrame, path: str, columns: Sequence[str], per: str | None = None
) -> None:
    partition_columns = [BUCKET, per] if per else []
    lines = rows.select(
        *partition_columns, F.coalesce("opening", diagram_line(columns)).alias("line")
    )
    if per and (local_root := resolve_local_path(rows.sparkSession, path)):
        # This runs inside Spark's write job, which still overwrites the previous output and adds the success marker.
        lines = stored_by_tasks(lines, local_root, per)
    create_overwrite_writer(lines, path).options(
        **WITHOUT_CHECKSUM_FILES, **_TASK_COMMIT_OPTIONS
    ).partitionBy(*partition_columns).text(path)


def _build_csv_rows(styled: DataFrame, separate_header: bool) -> DataFrame:
    if not separate_header:
        return _build_document_rows(styled, STYLED_NODE_COLUMNS, ()).select(
            *STYLED_NODE_COLUMNS
        )
    header = styled.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(name).alias(name) for name in STYLED_NODE_COLUMNS)
    )
    nodes = styled.select(
        *(F.col(column).cast("string") for column in STYLED_NODE_COLUMNS)
    )
    return header.union(nodes.orderBy(*_get_node_sort_keys(STYLED_NODE_COLUMNS)))


def write_node_csv(
    styled: DataFrame,
    path: str,
    cp1250: bool = False,
    compress: bool = False,
    separate_header: bool = False,
) -> None:
    """Write styled nodes as the sorted relationship CSV. Only the first part file has the header.

    With ``separate_header``, that file contains only the header, and nodes that are already range-partitioned in
    document order are sorted without a shuffle.
    """
    write_csv(
        _build_csv_rows(styled, separate_header), path, cp1250, compress, header=False
    )


def write_import_text(
    styled: DataFrame,
    path: str,
    per: str | None = None,
    include_positions: bool = False,
    nodes_per_part: int = MAX_NODES_PER_PART,
) -> None:
    """Write UTF-8 diagram import text: the directives, a header, then one line per node in document order.

    With ``per``, each value of that column gets its own document in its
    :func:`~lineloom.functions.placement.document_folder`; null is treated as an empty string. Each document is a
    single file unless it has more than ``nodes_per_part`` nodes. With ``include_positions``, the nodes' ``x`` and
    ``y`` override the drawing tool's automatic layout.
    """
    columns = STYLED_NODE_COLUMNS + (POSITION_COLUMNS if include_positions else ())
    directives = DIRECTIVES + (POSITION_DIRECTIVES if include_positions else ())
    if not per:
        _write_lines(_build_document_rows(styled, columns, directives), path, columns)
        return
    with short_lived_stages(styled.sparkSession):
        # Most documents have fewer nodes than directives, so combine the directives into one row before sorting.
        rows = _build_partitioned_document_rows(
            styled, columns, ["\n".join(directives)], per, nodes_per_part
        )
        _write_lines(rows, path, columns, per)


def write_change_diagram(nodes: DataFrame, path: str, label: str) -> None:
    """Write import text for nodes with a ``status`` and no icon, with ``label`` as a leading comment line."""
    columns = (*STYLED_NODE_COLUMNS, "status")
    rows = _build_document_rows(
        nodes.withColumn("image", F.lit(None)), columns, (f"## {label}", *DIRECTIVES)
    )
    _write_lines(rows, path, columns)


@contextmanager
def _cache_sorted_rows(styled: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the CSV rows and the import text rows from a single sort, cached until the context exits."""
    spark = styled.sparkSession
    with session_setting(spark, _CACHE_PARTITIONING_CONF, "true"), session_setting(
        spark, _CACHE_COMPRESSION_CONF, "false"
    ):
        rows = _build_document_rows(styled, STYLED_NODE_COLUMNS, DIRECTIVES).persist()
    try:
        yield rows.where(F.col("section") >= len(DIRECTIVES)).select(
            *STYLED_NODE_COLUMNS
        ), rows
    finally:
        rows.unpersist()


def write_csv_and_import_text(styled: DataFrame, csv_path: str, text_path: str) -> None:
    """Write the outputs of :func:`write_node_csv` and :func:`write_import_text` from a single sort."""
    with _cache_sorted_rows(styled) as (csv_rows, text_rows):
        csv_job = partial(write_csv, csv_rows, csv_path, header=False)
        run_together(
            styled.sparkSession,
            [csv_job, partial(_write_lines, text_rows, text_path, STYLED_NODE_COLUMNS)],
        )


def write_csv_and_import_text_as_single_files(
    styled: DataFrame, csv_path: str, text_path: str
) -> None:
    """Like :func:`write_csv_and_import_text`, but write each document as a single plain file."""
    with _cache_sorted_rows(styled) as (csv_rows, text_rows):
        csv_job = partial(write_single_file, csv_rows.select(csv_record()), csv_path)
        text_job = partial(
            write_single_file,
            text_rows.select(F.coalesce("opening", diagram_line())),
            text_path,
        )
        run_together(styled.sparkSession, [csv_job, text_job])
