"""Post-run jobs: change digests for administrators and corrections for late-arriving responses.

Like the jobs in :mod:`lineloom.jobs.runs`, these accept all responses or only new ones and reprocess only the
affected runs. They are idempotent: replaying the same responses writes nothing.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lineloom.folders import list_names, make_folder
from lineloom.jobs.runs import archive_runs
from lineloom.operators.crawl_history import CrawlHistory
from lineloom.operators.nodes import lineage_nodes, union_nodes
from lineloom.operators.snapshots import consecutive_pairs, get_pair_times
from lineloom.operators.verdicts import assign_change_recipients, corrections
from lineloom.plans.staging import short_lived_stages, stage
from lineloom.sinks.response_log import ResponseLog
from lineloom.sinks.run_archive import (
    RunArchive,
    RunCompletionMarkers,
    RunTable,
    batch_runs,
)

PUBLICATION_DELAY = timedelta(hours=6)

DIGEST_SCHEMA = "crawl_ts timestamp, recipient string, workspace_id string, type string, id string, change string, name string"
CORRECTION_SCHEMA = (
    "crawl_ts timestamp, type string, id string, reported string, actual string"
)


def write_admin_digests(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write the changes in each administrator's workspaces for every run after the first. No notifications are sent.

    ``digests`` has one folder per run, sorted by recipient. Changes in workspaces without an administrator are
    written to ``unaddressed_changes`` with a null recipient. Returns the union of both for all runs so far.
    """
    spark = responses.sparkSession
    response_log = ResponseLog(spark, output_dir)
    response_log.add(responses)
    loads = response_log.newest_loads()
    pairs_by_run = {pair.latest: pair for pair in consecutive_pairs(loads)}
    completed_runs = RunCompletionMarkers(spark, f"{output_dir}/digested_runs", loads)
    digests = RunTable(spark, f"{output_dir}/digests", DIGEST_SCHEMA)
    unaddressed = RunTable(spark, f"{output_dir}/unaddressed_changes", DIGEST_SCHEMA)

    for runs in batch_runs([run for run in pairs_by_run if run not in completed_runs]):
        pending_pairs = [pairs_by_run[run] for run in runs]
        history = CrawlHistory(response_log.needed_for(runs[0], loads))
        with short_lived_stages(spark):
            nodes = stage(union_nodes(history.catalogs(get_pair_times(pending_pairs))))
            changes = stage(
                assign_change_recipients(nodes, pending_pairs).withColumnRenamed(
                    "snapshot_ts", "crawl_ts"
                )
            )
            digests.replace(
                changes.where("recipient IS NOT NULL"),
                runs,
                ["recipient", "workspace_id", "type", "id"],
            )
            unaddressed.replace(changes.where("recipient IS NULL"), runs)
        completed_runs.add(*runs)
    return digests.read(list(pairs_by_run)).unionByName(
        unaddressed.read(list(pairs_by_run))
    )


def _require_consistent_delay(
    spark: SparkSession, folder: str, delay: timedelta
) -> None:
    """Record the publication delay, raising ``ValueError`` if existing output was published with a different one."""
    marker = f"seconds={delay.total_seconds()}"
    if conflicts := set(list_names(spark, folder)) - {marker}:
        raise ValueError(
            f"These runs were published with another delay ({min(conflicts)}); use a new output folder."
        )
    make_folder(spark, f"{folder}/{marker}")


def correct_late_runs(
    responses: DataFrame, output_dir: str, delay: timedelta = PUBLICATION_DELAY
) -> DataFrame:
    """Publish each run from responses that landed within ``delay`` of its crawl start, then correct it for late data.

    ``provisional`` holds the snapshots and reports as of the cutoff. The archive in ``output_dir`` itself is
    restated from the first run affected by a late response, so it always matches a full rebuild.
    ``corrections`` lists the nodes on which a run's two reports disagree: false positives and missed changes.
    Returns the corrections for all runs so far. Use one output folder per delay and store no other snapshots in it.
    """
    spark = responses.sparkSession
    _require_consistent_delay(spark, f"{output_dir}/provisional/delay", delay)
    response_log = ResponseLog(spark, output_dir)
    response_log.add(responses)
    loads = response_log.newest_loads()

    def build_provisional_nodes(runs: list[datetime]) -> DataFrame:
        return lineage_nodes(
            CrawlHistory(
                response_log.needed_when_due(runs[0], loads, delay)
            ).punctual_catalogs(runs, delay)
        )

    provisional = RunArchive(
        spark,
        f"{output_dir}/provisional",
        response_log.punctual_loads(list(loads), delay),
    )
    provisional.publish(build_provisional_nodes)
    final = archive_runs(spark, response_log, loads, output_dir)

    compared_runs = list(loads)[1:]
    corrected_runs = RunCompletionMarkers(spark, f"{output_dir}/corrected_runs", loads)
    table = RunTable(spark, f"{output_dir}/corrections", CORRECTION_SCHEMA)
    if runs := [run for run in compared_runs if run not in corrected_runs]:
        new_corrections = corrections(provisional.changes(runs), final.changes(runs))
        table.replace(
            new_corrections.withColumnRenamed("snapshot_ts", "crawl_ts"), runs
        )
        corrected_runs.add(*runs)
    return table.read(compared_runs)
