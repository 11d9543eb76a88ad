"""Command-line interface: ``python -m eventsieve <job> ...``, or ``spark-submit`` on ``eventsieve/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventsieve import schema
from eventsieve.jobs import (
    archive,
    clean_events,
    dashboard,
    event_merge,
    fault_report,
    purge,
    session_table,
    upload_ingest,
)
from eventsieve.jobs.csv_export import clean_and_summarize
from eventsieve.jobs.run import LAYOUTS, process_files, process_uploads
from eventsieve.plans.catalog import MODULES, discover_queries
from eventsieve.session import build_session
from eventsieve.sources.store import Store
from eventsieve.sources.watched import read_table_stream
from eventsieve.streaming import ingest, journeys, windows
from eventsieve.streaming.base import AVAILABLE_NOW


def _refresh_dashboard(store: Store, uploads: DataFrame) -> None:
    """Rebuild all dashboard tables from the uploads."""
    dashboard.refresh_dashboard(store, process_uploads(uploads))


# Job name -> (job function, schema of its Parquet input).
_TABLE_JOBS = {
    "archive": (archive.archive_uploads, schema.UPLOADS),
    "dashboard": (_refresh_dashboard, schema.UPLOADS),
    "upload-reports": (dashboard.report_each_upload, schema.UPLOADS),
    "upload-faults": (fault_report.report_upload_faults, schema.UPLOADS),
    "ingest-uploads": (upload_ingest.ingest_uploads, schema.UPLOADS),
    "clean-events": (clean_events.rebuild_clean_events, schema.EVENT_LINES),
    "merge-events": (event_merge.merge_weekly_loads, schema.EVENT_LOG),
    "publish-log": (purge.publish_log, schema.EVENT_LOG),
    "purge-accounts": (purge.purge_accounts, "user_id BIGINT"),
}
_TABLE_STREAMS = {
    "quarantine": (ingest.start_quarantine, schema.EVENT_LINES),
    "counters": (ingest.start_counters, schema.EVENT_LINES),
    "skip-rate-alerts": (windows.start_skip_rate_alerts, schema.EVENT_LINES),
    "dedup": (windows.start_dedup, schema.EVENT_LOG),
    "trend": (windows.start_trend, schema.EVENT_LOG),
    "user-spikes": (windows.start_user_spikes, schema.EVENT_LOG),
    "visits": (journeys.start_visits, schema.EVENT_LOG),
    "click-outcomes": (journeys.start_click_outcomes, schema.EVENT_LOG),
}
_VIEWS = {"timeline": dashboard.chosen_timeline, "trend": dashboard.chosen_chart}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    args.run(build_session(), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventsieve", description="Clean JSON event feeds and summarise them."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *required_options: str, described_by=None
    ) -> argparse.ArgumentParser:
        summary = (described_by or handler).__doc__.splitlines()[0].replace("``", "")
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(run=handler)
        for option in required_options:
            command_parser.add_argument(option, required=True)
        return command_parser

    sessions_parser = add_command(
        "sessions", _run_sessions, "--input", "--sessions", "--skipped"
    )
    for file_parser in (
        sessions_parser,
        add_command("file-dashboard", _run_file_dashboard, "--input", "--store"),
    ):
        file_parser.add_argument(
            "--layout",
            choices=LAYOUTS,
            default="objects",
            help="'lines' for JSON Lines; 'objects' takes any layout",
        )
    sessions_parser.add_argument(
        "--single-file", action="store_true", help="write each CSV as one part file"
    )
    for name, (job, _) in _TABLE_JOBS.items():
        add_command(name, _run_table_job, "--input", "--store", described_by=job)
    add_command("file-faults", _run_file_faults, "--input", "--store")
    add_command("superseded", _list_superseded, "--store").add_argument(
        "--keep-commits", type=int, default=1
    )
    add_command("replay-quarantine", _run_replay, "--store")
    upsert_parser = add_command(
        "upsert-sessions", _run_upsert, "--input", "--store", "--load-id"
    )
    upsert_parser.add_argument(
        "--start-from", help="Parquet table of sessions with which a new store begins"
    )
    stream_parser = add_command("stream", _run_stream, "--input", "--store")
    stream_parser.add_argument("job", choices=["sessions", *_TABLE_STREAMS])
    stream_parser.add_argument(
        "--every",
        help="keep running with this interval, such as '1 minute'; else stop when caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    query_parser = add_command("query", _run_query, "--tables")
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries(*MODULES)),
        metavar="name",
        help="one of: %(choices)s",
    )
    view_parser = add_command("view", _run_view, "--store")
    view_parser.add_argument("name", choices=_VIEWS)
    for result_parser in (query_parser, view_parser):
        result_parser.add_argument(
            "--user",
            type=int,
            help="the id of the user whose timeline or trend is wanted",
        )
        result_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; else the first rows are shown",
        )
    return parser


def _run_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process JSON event files into a sessions CSV and a skipped-records CSV, and print the counters."""
    counters = clean_and_summarize(
        spark, args.input, args.sessions, args.skipped, args.layout, args.single_file
    )
    print("\n".join(f"{name}: {count}" for name, count in counters.items()))


def _run_file_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all dashboard tables from JSON event files."""
    dashboard.refresh_dashboard(
        Store(spark, args.store), process_files(spark, args.input, args.layout)
    )


def _run_file_faults(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the validation error, line and column for each skipped record in JSON event files."""
    fault_report.report_file_faults(Store(spark, args.store), args.input)


def _run_view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Output the dashboard timeline or trend for one user, or for all users by default."""
    _write_or_show(_VIEWS[args.name](Store(spark, args.store), args.user), args.output)


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the store folders that are no longer referenced by the latest commits."""
    for folder in Store(spark, args.store).superseded_folders(args.keep_commits):
        print(folder)


def _run_table_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, input_schema = _TABLE_JOBS[args.command]
    job(Store(spark, args.store), spark.read.schema(input_schema).parquet(args.input))


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover records with epoch or day-first timestamps from the clean-events quarantine."""
    clean_events.replay_quarantine(Store(spark, args.store))


def _run_upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Idempotently upsert an event log load into the sessions table."""
    store = Store(spark, args.store)
    if args.start_from:
        session_table.import_sessions(
            store, spark.read.schema(schema.SESSIONS).parquet(args.start_from)
        )
    session_table.upsert_load(
        store, spark.read.schema(schema.EVENT_LOG).parquet(args.input), args.load_id
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files from a directory (JSON for 'sessions', Parquet otherwise) and update the output tables."""
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    if args.job == "sessions":
        ingest.start_file_sessions(
            spark, args.input, args.store, trigger, args.files_per_batch
        ).wait()
    else:
        start_stream, input_schema = _TABLE_STREAMS[args.job]
        start_stream(
            read_table_stream(spark, args.input, input_schema, args.files_per_batch),
            args.store,
            trigger,
        ).wait()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    query = discover_queries(*MODULES)[args.name]
    query_kwargs = {} if args.user is None else {"user_id": args.user}
    if query_kwargs and "user_id" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} does not take --user")
    _write_or_show(query(spark, args.tables, **query_kwargs), args.output)


def _write_or_show(result_df: DataFrame, output_path: str | None) -> None:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
