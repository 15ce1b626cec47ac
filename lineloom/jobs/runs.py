"""Jobs that build lineage directly from landed responses, in full or incrementally per crawl.

The incremental jobs persist parsed responses. They accept all responses or only new ones, in any order and any
number of times: the output always matches a single call with all responses.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.stamps import snapshot_id
from lineloom.jobs.ingest import require_recovered
from lineloom.operators.crawl_history import CrawlHistory, parse_distinct_responses
from lineloom.operators.crawls import get_rejected_responses
from lineloom.operators.nodes import lineage_nodes, union_nodes
from lineloom.operators.snapshots import filter_snapshots
from lineloom.plans.concurrency import run_together
from lineloom.plans.joins import join_on, anti_join, semi_join, union_all
from lineloom.plans.run_times import (
    lookup_by_time,
    create_times_table,
    aggregate_by_time,
)
from lineloom.plans.staging import short_lived_stages, stage
from lineloom.schemas import NODE_COLUMNS, build_string_schema
from lineloom.sinks.batches import UpsertTable
from lineloom.sinks.outputs import write_partitions, write_table
from lineloom.sinks.response_log import ResponseLog
from lineloom.sinks.run_archive import RunArchive, batch_runs

_SCOPED_NODE = ("workspace_id", *NODE_COLUMNS)

# Each run also has a row with a null workspace, whose load is the high-water mark of the responses it processed.
_RUN_LOG_SCHEMA = (
    "crawl_ts timestamp, workspace_id string, action string, nodes bigint, rows_added bigint, rows_removed bigint, "
    "load int"
)


def build_from_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest lineage to ``nodes`` and the requests without a fresh response to ``stale_requests``."""
    history = CrawlHistory(parse_distinct_responses(responses))
    write_tasks = [
        lambda: write_table(lineage_nodes(history.catalog()), f"{output_dir}/nodes"),
        lambda: write_table(history.stale_requests(), f"{output_dir}/stale_requests"),
    ]
    return run_together(responses.sparkSession, write_tasks)[0]


def publish_and_compare_runs(
    responses: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write a snapshot and a change report for each crawl, and return the changes for all runs so far.

    A run is complete once its snapshot and report are stored, and is invalidated when a new response lands for it or
    an earlier crawl. The job resumes at the first pending run. Invalid responses of pending runs are first written
    to ``run_rejections``; with ``strict``, an unrecovered response fails the job before anything is built.
    """
    log = ResponseLog(responses.sparkSession, output_dir)
    log.add(responses)
    return archive_runs(
        responses.sparkSession, log, log.newest_loads(), output_dir, strict
    ).changes()


def archive_runs(
    spark: SparkSession,
    log: ResponseLog,
    loads: dict[datetime, int],
    output_dir: str,
    strict: bool = False,
) -> RunArchive:
    """Publish runs from an existing response log and its latest ``loads``. See :func:`publish_and_compare_runs`."""
    archive = RunArchive(spark, output_dir, loads)
    if archive.pending:
        rejected = get_rejected_responses(
            log.read()
            .where(F.col("crawl_ts").isin(archive.pending))
            .drop("valid", "load")
        )
        rejected_by_run = rejected.withColumn(
            "snapshot_id", snapshot_id(F.col("crawl_ts"))
        )
        write_partitions(rejected_by_run, f"{output_dir}/run_rejections", "snapshot_id")
        if strict:
            require_recovered(rejected)
    archive.publish(
        lambda runs: lineage_nodes(
            CrawlHistory(log.needed_for(runs[0], loads)).catalogs(runs)
        )
    )
    return archive


def _build_nodes(
    parsed: DataFrame, workspaces: DataFrame, runs: list[datetime]
) -> DataFrame:
    """Build the nodes of the given workspaces as of each run."""
    is_listing = F.col("endpoint") == "workspaces"
    relevant_responses = parsed.where(is_listing).unionByName(
        semi_join(parsed.where(~is_listing), workspaces)
    )
    return stage(union_nodes(CrawlHistory(relevant_responses).catalogs(runs)))


def _diff_nodes(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return distinct nodes per ``snapshot_ts``, with ``now`` and ``before`` flags for presence in each input."""
    return (
        union_all([after.withColumn("is_new", F.lit(True)), before])
        .groupBy("snapshot_ts", *_SCOPED_NODE)
        .agg(
            (F.count("is_new") > 0).alias("now"),
            F.bool_or(F.isnull("is_new")).alias("before"),
        )
    )


def _summarize_workspace_changes(node_diff: DataFrame) -> DataFrame:
    in_current = F.col("now")
    in_previous = F.col("before")
    action = (
        F.when(~F.bool_or(in_previous), "inserted")
        .when(~F.bool_or(in_current), "deleted")
        .when(F.bool_and(in_current & in_previous), "untouched")
        .otherwise("rewritten")
    )
    return node_diff.groupBy(
        F.col("snapshot_ts").alias("crawl_ts"), "workspace_id"
    ).agg(
        action.alias("action"),
        F.count_if(in_current).alias("nodes"),
        F.count_if(~in_previous).alias("rows_added"),
        F.count_if(~in_current).alias("rows_removed"),
    )


class IncrementalLineage:
    """A node table keyed by workspace. Each crawl rebuilds the affected workspaces and upserts those that changed."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._responses = ResponseLog(spark, root)
        self._nodes = UpsertTable(
            spark,
            f"{root}/workspace_nodes",
            build_string_schema(_SCOPED_NODE),
            ["workspace_id"],
        )
        self._log = UpsertTable(spark, f"{root}/run_log", _RUN_LOG_SCHEMA, ["crawl_ts"])

    def nodes(self) -> DataFrame:
        """Return the current nodes of every workspace."""
        return self._nodes.read()

    def run_log(self) -> DataFrame:
        """Return the action and the total, added and removed row counts per applied run and workspace."""
        return self._committed_log().where("workspace_id IS NOT NULL").drop("load")

    def update(self, responses: DataFrame) -> None:
        """Reprocess applied runs affected by late responses in a single commit, then apply newer crawls in order."""
        self._responses.add(responses)
        loads = self._responses.newest_loads()
        applied_loads = aggregate_by_time(
            self._committed_log().where("workspace_id IS NULL"),
            "crawl_ts",
            F.max("load"),
        )
        pending_runs = [
            run for run, load in loads.items() if applied_loads.get(run) != load
        ]
        late_runs = [
            run for run in pending_runs if applied_loads and run <= max(applied_loads)
        ]

        for runs in filter(
            None, [late_runs, *batch_runs(pending_runs[len(late_runs) :])]
        ):
            previous_runs = [run for run in loads if run < runs[0]][-1:]
            valid_responses = self._responses.needed_for(runs[0], loads).where("valid")
            with short_lived_stages(self._spark):
                affected_workspaces = stage(
                    self._touched(valid_responses, runs, previous_runs, applied_loads)
                )
                if runs is late_runs:
                    rebuilt_nodes = _build_nodes(
                        valid_responses, affected_workspaces, [*previous_runs, *runs]
                    )
                    next_run_ts = lookup_by_time(
                        "snapshot_ts", dict(pairwise([*previous_runs, *runs]))
                    ).cast("timestamp")
                    before = rebuilt_nodes.withColumn("snapshot_ts", next_run_ts).where(
                        "snapshot_ts IS NOT NULL"
                    )
                    steps = _diff_nodes(filter_snapshots(rebuilt_nodes, runs), before)
                    self._commit(
                        {run: loads[run] for run in runs},
                        applied_loads,
                        affected_workspaces,
                        rebuilt_nodes,
                        steps,
                    )
                else:
                    rebuilt_nodes = _build_nodes(
                        valid_responses, affected_workspaces, runs
                    )
                    for run in runs:
                        self._commit(
                            {run: loads[run]},
                            applied_loads,
                            affected_workspaces,
                            rebuilt_nodes,
                        )

    def _committed_log(self) -> DataFrame:
        return self._log.read(before=self._nodes.next_batch())

    def _touched(
        self,
        valid_responses: DataFrame,
        runs: list[datetime],
        previous_runs: list[datetime],
        applied_loads: dict[datetime, int],
    ) -> DataFrame:
        """Return the workspaces with new responses, listing changes or previously logged changes in these runs."""
        new_responses = valid_responses.where(
            F.col("load")
            > lookup_by_time(
                "crawl_ts", {run: applied_loads.get(run, -1) for run in runs}
            )
        )
        listings = (
            CrawlHistory(valid_responses.where("endpoint = 'workspaces'"))
            .catalogs([*previous_runs, *runs])
            .workspaces
        )
        listing_changes = (
            listings.groupBy(F.col("id").alias("workspace_id"), "name")
            .count()
            .where(F.col("count") <= len(runs))
        )
        logged_changes = self.run_log().where(
            F.col("crawl_ts").isin(runs) & (F.col("action") != "untouched")
        )
        return (
            union_all(
                df.select("workspace_id")
                for df in (new_responses, listing_changes, logged_changes)
            )
            .dropna()
            .distinct()
        )

    def _commit(
        self,
        loads: dict[datetime, int],
        applied_loads: dict[datetime, int],
        affected_workspaces: DataFrame,
        rebuilt_nodes: DataFrame,
        steps: DataFrame | None = None,
    ) -> None:
        """Log the runs in ``loads``, commit by upserting the latest run's nodes, and update ``applied_loads`` in place.

        ``steps`` holds the per-run diffs to log. It defaults to the diff against the stored nodes.
        """
        batch_id = self._nodes.next_batch()
        latest_run = max(loads)
        stored_nodes = self._nodes.lookup(affected_workspaces).withColumn(
            "snapshot_ts", F.lit(latest_run)
        )
        node_diff = stage(
            _diff_nodes(filter_snapshots(rebuilt_nodes, [latest_run]), stored_nodes)
        )
        watermarks = create_times_table(
            self._spark, ["crawl_ts"], list(zip(loads))
        ).withColumn("load", lookup_by_time("crawl_ts", loads))
        unaffected_entries = anti_join(
            self._carried_over(list(loads), applied_loads), affected_workspaces
        )
        self._log.upsert(
            union_all(
                [
                    _summarize_workspace_changes(node_diff if steps is None else steps),
                    unaffected_entries,
                    watermarks,
                ]
            ),
            batch_id,
        )

        changed_workspaces = (
            node_diff.where("now != before").select("workspace_id").distinct()
        )
        self._nodes.upsert(
            semi_join(node_diff.where("now"), changed_workspaces).select(*_SCOPED_NODE),
            batch_id,
            replaced=changed_workspaces,
        )
        applied_loads.update(loads)

    def _carried_over(
        self, runs: list[datetime], applied_loads: dict[datetime, int]
    ) -> DataFrame:
        """Return each run's existing log entries, or carry forward the previous run's entries as ``untouched``."""
        source_runs = {
            run: max(candidates)
            for run in runs
            if (candidates := [time for time in applied_loads if time <= run])
        }
        entries = self.run_log().where(
            F.col("crawl_ts").isin(list(source_runs.values()))
        )
        return (
            join_on(
                entries,
                create_times_table(
                    self._spark, ["run", "crawl_ts"], list(source_runs.items())
                ),
                ["crawl_ts"],
            )
            .where("run = crawl_ts OR nodes > 0")
            .selectExpr(
                "workspace_id",
                "nodes",
                "IF(run = crawl_ts, action, 'untouched') AS action",
                "IF(run = crawl_ts, rows_added, 0) AS rows_added",
                "IF(run = crawl_ts, rows_removed, 0) AS rows_removed",
                "run AS crawl_ts",
            )
        )
