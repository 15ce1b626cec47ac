"""Helpers for comparing Spark results with reference SQL and for building small test inputs."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lineloom.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(day_of_month: int, **offset) -> datetime:
    """Return 06:00 UTC on the given day of March 2024, plus an optional ``timedelta`` offset."""
    return datetime(2024, 3, day_of_month, 6, tzinfo=timezone.utc) + timedelta(**offset)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples and a flat Spark DDL schema."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.table(
        [
            pa.array([row[i] for row in rows], dtype)
            for i, (_, dtype) in enumerate(fields)
        ],
        pa.schema(fields),
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(schema, list(rows)))


def write_tables(data_dir: Path, **tables) -> str:
    """Write the given rows as Parquet tables and return the directory. All other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, list(tables.get(name, []))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_response_rows(*responses) -> list[tuple]:
    """Build ``api_responses`` rows from ``(day, endpoint, workspace, resource, body)`` tuples.

    A list body is serialized as a valid listing response.
    """
    rows = []
    for response_id, (crawl_day, endpoint, workspace, resource, body) in enumerate(
        responses
    ):
        payload = json.dumps({"value": body}) if isinstance(body, list) else body
        fetched_at = day(crawl_day, seconds=response_id)
        rows.append(
            (
                response_id,
                day(crawl_day),
                endpoint,
                workspace,
                resource,
                fetched_at,
                fetched_at,
                200,
                payload,
            )
        )
    return rows


def snapshot_rows(*nodes) -> list[tuple]:
    """Build ``snapshot_rows`` rows from ``(day, type, id, name, parent, relatives)`` tuples."""
    return [
        (
            row_id,
            day(snapshot_day),
            day(snapshot_day, minutes=1),
            f'"{node_id}"',
            name,
            node_type,
            parent,
            relatives,
            "#fff",
            None,
        )
        for row_id, (
            snapshot_day,
            node_type,
            node_id,
            name,
            parent,
            relatives,
        ) in enumerate(nodes)
    ]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table."""
    connection = duckdb.connect(config={"threads": 4})
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(table) -> Counter:
    """Count the occurrences of each row, rounding floats to nine decimal places."""
    rows = to_tuples(table) if isinstance(table, DataFrame | pa.Table) else table
    return Counter(
        tuple(round(cell, 9) if isinstance(cell, float) else cell for cell in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same multiset of rows, showing a sample of the differences on failure."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the reference SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def get_file_scans(df: DataFrame) -> list:
    """Return the file scans in the final physical plan of a collected DataFrame. Reused exchanges add no scans."""

    def find_scans(node) -> list:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return find_scans(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return find_scans(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (
            [node]
            if node_type == "FileSourceScanExec"
            else [scan for child in children for scan in find_scans(child)]
        )

    return find_scans(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by the file scans of a collected DataFrame."""
    return sum(
        scan.metrics().apply("numOutputRows").value() for scan in get_file_scans(df)
    )


def make_fake_remote_dir(spark, local_dir: Path) -> str:
    """Simulate remote storage by mounting a local directory at a ViewFS URI that only Hadoop can open."""
    mount_table = uuid4().hex
    local_dir.mkdir(parents=True, exist_ok=True)
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./store", local_dir.as_uri()
    )
    return f"viewfs://{mount_table}/store"
