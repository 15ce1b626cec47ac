"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from lineloom.folders import exists
from lineloom.jobs import (
    archive,
    delivery,
    erasure,
    follow_up,
    ingest,
    publish,
    refresh,
    runs,
)
from lineloom.operators.diagram import PAGE_SIZE
from lineloom.operators.nodes import lineage_nodes
from lineloom.operators.styling import style_nodes
from lineloom.queries import all_queries
from lineloom.session import build_session
from lineloom.sinks.outputs import write_table
from lineloom.sinks.snapshots import SnapshotStore
from lineloom.sources.catalog import read_catalog
from lineloom.sources.responses import read_response_folder
from lineloom.sources.styles import default_styles, read_styles_tsv
from lineloom.sources.tables import (
    read_snapshot_rows,
    read_table,
    stream_table,
    unquote_ids,
)
from lineloom.streaming.change_feed import ChangeFeed
from lineloom.streaming.grants import AccessGrantsJob
from lineloom.streaming.health import CrawlHealthJob
from lineloom.streaming.listings import LatestListingsJob
from lineloom.streaming.new_sources import NewSourcesJob
from lineloom.streaming.registry import NodeRegistry
from lineloom.streaming.retries import RetryRecoveryJob
from lineloom.streaming.sessions import CrawlSessionsJob

_SNAPSHOT_STREAMS = {job.name: job for job in (ChangeFeed, NodeRegistry)}
_RESPONSE_STREAMS = {
    job.name: job
    for job in (
        LatestListingsJob,
        CrawlHealthJob,
        CrawlSessionsJob,
        RetryRecoveryJob,
        AccessGrantsJob,
        NewSourcesJob,
    )
}


def _load_styles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.styles:
        return read_styles_tsv(spark, args.styles)
    if exists(spark, f"{args.data}/node_styles.parquet"):
        return read_table(spark, args.data, "node_styles")
    return default_styles(spark)


def _responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.json_crawl:
        return read_response_folder(spark, args.data, args.json_crawl)
    return read_table(spark, args.data, "api_responses")


def _load_snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_snapshot_rows(spark, args.data)
        if args.data
        else SnapshotStore(spark, args.output).read()
    )


def _build_export_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    return {
        "catalog": read_catalog(spark, args.data),
        "styles": _load_styles(spark, args),
        "output_dir": args.output,
        "workspace_names": args.workspaces,
    }


def _publish(spark, args):
    """Store the lineage as a snapshot, a CSV and a diagram import file, named by run time."""
    run_time = args.run_time or datetime.now(timezone.utc).replace(microsecond=0)
    print(
        *publish.publish_lineage(
            run_time=run_time, **_build_export_kwargs(spark, args)
        ),
        sep="\n",
    )


def _export(spark, args):
    """Write the relationship CSV and the diagram import file under fixed names."""
    print(*publish.export_workspaces(**_build_export_kwargs(spark, args)), sep="\n")


def _deliver(spark, args):
    """Write the relationship CSV and the diagram import file as two standalone files."""
    print(*publish.deliver_single_files(**_build_export_kwargs(spark, args)), sep="\n")


def _export_diagrams(spark, args):
    """Write one diagram import file per workspace."""
    print(publish.export_workspace_diagrams(**_build_export_kwargs(spark, args)))


def _export_pages(spark, args):
    """Paginate the diagram and write one import file per page."""
    print(
        publish.export_diagram_pages(
            page_size=args.page_size, **_build_export_kwargs(spark, args)
        )
    )


def _export_positioned(spark, args):
    """Write a diagram import file with precomputed node positions."""
    print(publish.export_positioned_diagram(**_build_export_kwargs(spark, args)))


def _export_legacy(spark, args):
    """Write Windows-1250 CSV and quarantine rows that cannot be encoded."""
    styled_df = style_nodes(
        lineage_nodes(read_catalog(spark, args.data), args.workspaces),
        _load_styles(spark, args),
    )
    print(
        *publish.export_legacy_csv(styled_df, args.output, not args.plain, args.strict),
        sep="\n",
    )


def _validate(spark, args):
    """Quarantine invalid responses."""
    ingest.validate_responses(_responses(spark, args), args.output, args.strict)


def _ingest(spark, args):
    """Load new responses into one typed table per endpoint."""
    ingest.IngestedCatalog(spark, args.output).ingest(_responses(spark, args))


def _build(spark, args):
    """Write the node table from each request's latest valid response."""
    runs.build_from_responses(_responses(spark, args), args.output)


def _run_crawls(spark, args):
    """Store a snapshot and a change report for every crawl that lacks them."""
    runs.publish_and_compare_runs(_responses(spark, args), args.output, args.strict)


def _correct_runs(spark, args):
    """Publish each crawl as of its deadline, restate it with late-arriving responses and list the corrections."""
    follow_up.correct_late_runs(
        _responses(spark, args), args.output, timedelta(hours=args.due_after)
    )


def _write_digests(spark, args):
    """Write a digest for each administrator of the changes to their workspaces in each crawl."""
    follow_up.write_admin_digests(_responses(spark, args), args.output)


def _update_nodes(spark, args):
    """Apply new crawls to the per-workspace node table."""
    runs.IncrementalLineage(spark, args.output).update(_responses(spark, args))


def _refresh_assets(spark, args):
    """Merge the crawls into a copy of the stored asset tables."""
    responses = read_table(spark, args.data, "api_responses")
    refresh.refresh_catalog(read_catalog(spark, args.data), responses, args.output)


def _import_archive(spark, args):
    """Import a folder of legacy Windows-1250 snapshots."""
    archive.import_archive(spark, args.archive, args.output, args.convert_source_ids)


def _check_changes(spark, args):
    """Write the change report for the two latest snapshots."""
    if args.data:
        changes = archive.check_changes(
            read_snapshot_rows(spark, args.data), args.output
        )
    else:
        changes = archive.check_published_changes(spark, args.output)
    changes.groupBy("change").count().orderBy("change").show()


def _export_change_diagram(spark, args):
    """Write a diagram import file showing the changes between the two latest snapshots."""
    if args.data:
        archive.draw_changes(read_snapshot_rows(spark, args.data), args.output)
    else:
        store = SnapshotStore(spark, args.output)
        latest_run_times = store.times()[-2:]
        archive.draw_changes(
            store.read(latest_run_times), args.output, latest_run_times
        )


def _update_history(spark, args):
    """Merge newer snapshots into the history table."""
    archive.update_history(_load_snapshots(spark, args), args.output)


def _write_closure(spark, args):
    """Write the downstream transitive closure of each node in the latest snapshot."""
    archive.write_downstream_closure(_load_snapshots(spark, args), args.output)


def _prune(spark, args):
    """Copy the snapshots, dropping consecutive duplicates."""
    archive.prune_archive(_load_snapshots(spark, args), args.output)


def _deliver_archive(spark, args):
    """Write every run to a store as one CSV, one diagram import file and one change document."""
    folders = delivery.StoreFolders(*args.folders)
    print(
        *delivery.deliver_archive(
            read_table(spark, args.data, "snapshot_rows"), args.output, folders
        ),
        sep="\n",
    )


def _backfill_workspaces(spark, args):
    """Backfill the workspaces that each archived node belongs to."""
    archive.backfill_workspaces(_load_snapshots(spark, args), args.output)


def _erase_departed(spark, args):
    """Copy the archive with departed users removed."""
    erasure.erase_departed_people(
        spark, args.data, args.output, args.absent_from
    ).log.orderBy("snapshot_ts").show()


def _stream(spark, args):
    """Start or resume a streaming job."""
    if args.job in _SNAPSHOT_STREAMS:
        job = _SNAPSHOT_STREAMS[args.job](spark, args.output)
        stream_df = unquote_ids(
            stream_table(spark, args.data, "snapshot_rows", args.files_per_batch)
        )
    else:
        extra_args = (
            [read_table(spark, args.data, "datasources")]
            if args.job == NewSourcesJob.name
            else []
        )
        job = _RESPONSE_STREAMS[args.job](spark, args.output, *extra_args)
        stream_df = stream_table(
            spark, args.data, "api_responses", args.files_per_batch
        )
    job.start(stream_df, args.every).awaitTermination()


def _query(spark, args):
    """Write the result of a predefined query as Parquet."""
    write_table(
        all_queries()[args.name](spark, args.data), f"{args.output}/{args.name}"
    ).show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument(
        "--data", required=True, help="folder of <table>.parquet"
    )
    export_options = argparse.ArgumentParser(add_help=False, parents=[table_options])
    export_options.add_argument(
        "--workspaces", nargs="*", metavar="NAME", help="exact names; default: all"
    )
    export_options.add_argument(
        "--styles", help="tab-separated lookup; default: node_styles, else built in"
    )
    response_options = argparse.ArgumentParser(add_help=False, parents=[table_options])
    response_options.add_argument(
        "--json-crawl",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="--data holds this crawl as JSON files",
    )
    snapshot_options = argparse.ArgumentParser(add_help=False)
    snapshot_options.add_argument(
        "--data",
        help="folder of snapshot_rows.parquet; default: the snapshots in --output",
    )
    strict_options = argparse.ArgumentParser(add_help=False)
    strict_options.add_argument(
        "--strict",
        action="store_true",
        help="fail on rows that would be set aside for good",
    )

    parser = argparse.ArgumentParser(
        prog="lineloom", description="Lineage jobs for a BI catalog."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument(
            "--output", required=True, help="folder below which the job writes"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("publish", _publish, export_options).add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="UTC unless it has a zone; default: now",
    )
    add_command("export", _export, export_options)
    add_command("deliver", _deliver, export_options)
    add_command("export-diagrams", _export_diagrams, export_options)
    add_command("export-pages", _export_pages, export_options).add_argument(
        "--page-size", type=int, default=PAGE_SIZE
    )
    add_command("export-positioned", _export_positioned, export_options)
    add_command(
        "export-legacy", _export_legacy, export_options, strict_options
    ).add_argument("--plain", action="store_true", help="do not compress")
    add_command("validate", _validate, response_options, strict_options)
    add_command("ingest", _ingest, response_options)
    add_command("build", _build, response_options)
    add_command("run-crawls", _run_crawls, response_options, strict_options)
    add_command("correct-runs", _correct_runs, response_options).add_argument(
        "--due-after",
        type=float,
        default=follow_up.PUBLICATION_DELAY / timedelta(hours=1),
        metavar="HOURS",
        help="from a crawl's start to its publication; default: %(default)s",
    )
    add_command("write-digests", _write_digests, response_options)
    add_command("update-nodes", _update_nodes, response_options)
    add_command("refresh-assets", _refresh_assets, table_options)
    import_parser = add_command("import-archive", _import_archive)
    import_parser.add_argument(
        "--archive", required=True, help="folder of 'yyyy-MM-dd HH:mm.csv'"
    )
    import_parser.add_argument(
        "--convert-source-ids",
        action="store_true",
        help="make them match new snapshots",
    )
    add_command("check-changes", _check_changes, snapshot_options)
    add_command("draw-changes", _export_change_diagram, snapshot_options)
    add_command("update-history", _update_history, snapshot_options)
    add_command("write-closure", _write_closure, snapshot_options)
    add_command("prune", _prune, snapshot_options)
    add_command("deliver-archive", _deliver_archive, table_options).add_argument(
        "--folders",
        nargs=3,
        default=delivery.StoreFolders(),
        metavar=("CSV", "DIAGRAMS", "CHANGES"),
    )
    add_command("backfill-workspaces", _backfill_workspaces, snapshot_options)
    add_command("erase-departed", _erase_departed, table_options).add_argument(
        "--absent-from",
        type=int,
        default=2,
        metavar="N",
        help="newest snapshots; default: %(default)s",
    )
    stream_parser = add_command("stream", _stream, table_options)
    stream_parser.add_argument("job", choices=[*_SNAPSHOT_STREAMS, *_RESPONSE_STREAMS])
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; default: catch up and stop",
    )
    stream_parser.add_argument("--files-per-batch", type=int, metavar="N")
    add_command("query", _query, table_options).add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand in the given session, falling back to the ``spark-submit`` session or a local one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lineloom").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
