"""Check that streaming jobs match their specifications regardless of batching, arrival order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lineloom import lineage_nodes, read_table, stream_table
from lineloom.operators.crawl_history import catalog_from_records
from lineloom.queries import crawls, streams
from lineloom.schemas import TABLE_SCHEMAS
from lineloom.sources.tables import unquote_ids
from lineloom.streaming.change_feed import ChangeFeed
from lineloom.streaming.grants import AccessGrantsJob
from lineloom.streaming.health import CrawlHealthJob
from lineloom.streaming.listings import LatestListingsJob
from lineloom.streaming.new_sources import NewSourcesJob
from lineloom.streaming.registry import NodeRegistry
from lineloom.streaming.retries import RetryRecoveryJob
from lineloom.streaming.sessions import CrawlSessionsJob
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    day,
    make_response_rows,
    snapshot_rows,
    to_tuples,
)


class LandingTable:
    """A streaming source table that tests append Parquet files to."""

    def __init__(self, spark, data_dir: Path, table: str):
        self._spark = spark
        self._folder = data_dir
        self._table = table
        self._files = data_dir / f"{table}.parquet"
        self._files.mkdir()

    def land(self, rows):
        file_index = len(list(self._files.iterdir()))
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[self._table], rows),
            self._files / f"{file_index}.parquet",
        )
        stream = stream_table(
            self._spark, str(self._folder), self._table, files_per_batch=1
        )
        return unquote_ids(stream) if self._table == "snapshot_rows" else stream


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        pytest.param(
            ChangeFeed, "snapshot_rows", streams.CHANGE_FEED_SQL, id="change feed"
        ),
        pytest.param(
            NodeRegistry,
            "snapshot_rows",
            streams.STREAM_NODE_REGISTRY_SQL,
            id="registry",
        ),
        pytest.param(
            LatestListingsJob,
            "api_responses",
            streams.STREAM_LATEST_LISTINGS_SQL,
            id="listings",
        ),
        pytest.param(
            CrawlHealthJob,
            "api_responses",
            streams.STREAM_CRAWL_HEALTH_SQL,
            id="health",
        ),
        pytest.param(
            CrawlSessionsJob,
            "api_responses",
            streams.STREAM_CRAWL_SESSIONS_SQL,
            id="sessions",
        ),
        pytest.param(
            RetryRecoveryJob,
            "api_responses",
            streams.STREAM_RETRY_RECOVERY_SQL,
            id="retries",
        ),
        pytest.param(
            AccessGrantsJob,
            "api_responses",
            streams.STREAM_ACCESS_GRANTS_SQL,
            id="grants",
        ),
        pytest.param(
            NewSourcesJob,
            "api_responses",
            streams.STREAM_NEW_SOURCES_SQL,
            id="new sources",
        ),
    ],
)
def test_job_matches_sql_after_out_of_order_batches_and_replay(
    spark, tmp_path, output_dir, awkward_tables, awkward_dir, job_type, table, sql
):
    def create_job():
        extra_args = (
            [read_table(spark, awkward_dir, "datasources")]
            if job_type is NewSourcesJob
            else []
        )
        return job_type(spark, output_dir, *extra_args)

    def merge_then_fail(batch_df, batch_id):
        job_type.merge(failing_job, batch_df, batch_id)
        raise RuntimeError("stopped before the batch was committed")

    landing = LandingTable(spark, tmp_path, table)
    rows = awkward_tables[table]
    create_job().catch_up(landing.land(rows[0::3]))
    failing_job = create_job()
    failing_job.merge = merge_then_fail
    with pytest.raises(StreamingQueryException, match="stopped before"):
        failing_job.catch_up(landing.land(rows[1::3]))
    result = create_job().catch_up(landing.land(rows[2::3])).toArrow()
    assert result.num_rows
    assert_matches_sql(result, awkward_dir, sql)


def test_late_snapshot_clears_changes_of_identical_next_snapshot(
    spark, tmp_path, output_dir
):
    landing = LandingTable(spark, tmp_path, "snapshot_rows")
    feed = ChangeFeed(spark, output_dir)

    def ingest_snapshot(snapshot_day, name):
        changes = feed.catch_up(
            landing.land(snapshot_rows((snapshot_day, "reports", "r", name, "w", None)))
        )
        return to_tuples(changes.select("snapshot_ts", "previous_ts", "new_value"))

    assert ingest_snapshot(1, "Old") == []
    assert ingest_snapshot(3, "New") == [(day(3), day(1), "New")]
    assert ingest_snapshot(2, "New") == [(day(2), day(1), "New")]


def test_missing_node_is_soft_deleted_and_not_overwritten_by_late_snapshot(
    spark, tmp_path, output_dir
):
    landing = LandingTable(spark, tmp_path, "snapshot_rows")
    registry = NodeRegistry(spark, output_dir)
    for node in [
        (2, "users", "a", None),
        (3, "users", "b", "B"),
        (1, "users", "a", "Older name"),
    ]:
        nodes = registry.catch_up(landing.land(snapshot_rows((*node, None, None))))
    states = sorted(to_tuples(nodes.select("id", "name", "snapshots", "deleted")))
    assert states == [("a", None, 2, True), ("b", "B", 1, False)]


def test_late_response_merges_two_sessions(spark, tmp_path, output_dir):
    landing = LandingTable(spark, tmp_path, "api_responses")
    job = CrawlSessionsJob(spark, output_dir)
    responses = {
        m: (m, day(8), "users", "w", None, day(8, minutes=m), day(9), 200, None)
        for m in (0, 5, 10)
    }
    assert job.catch_up(landing.land([responses[0], responses[10]])).count() == 2
    assert to_tuples(job.catch_up(landing.land([responses[5], responses[0]]))) == [
        ("w", day(8), day(8, minutes=10), 3, 1, 0)
    ]


def test_alert_is_retracted_when_late_data_shows_grant_in_first_crawl(
    spark, tmp_path, output_dir
):
    landing = LandingTable(spark, tmp_path, "api_responses")
    job = AccessGrantsJob(spark, output_dir)
    admin = [{"identifier": "app", "groupUserAccessRight": "Admin"}]
    rows = make_response_rows(
        (8, "users", "w", None, []),
        (9, "users", "w", None, admin),
        (8, "users", "w", None, admin),
    )
    assert to_tuples(job.catch_up(landing.land(rows[:2]))) == [
        ("w", "app", "Admin", day(9), False)
    ]
    assert job.catch_up(landing.land(rows[2:])).isEmpty()


def test_latest_listings_produce_lineage_and_quarantine_rejected_responses(
    spark, awkward_dir, output_dir
):
    job = LatestListingsJob(spark, output_dir)
    job.catch_up(stream_table(spark, awkward_dir, "api_responses"))
    nodes = lineage_nodes(catalog_from_records(job.records()))
    assert_matches_sql(nodes, awkward_dir, crawls.LINEAGE_FROM_RESPONSES_SQL)
    reasons_sql = f"SELECT response_id, reason FROM ({crawls.REJECTED_RESPONSES_SQL})"
    assert_matches_sql(
        job.quarantined().select("response_id", "reason"), awkward_dir, reasons_sql
    )
