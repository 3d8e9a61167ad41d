"""Command-line interface. Run `python -m plumeline COMMAND --help` for details on each job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from plumeline.plans import backfill, exports, fault_scores, sensor_files
from plumeline.queries import catalog
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.session import get_session
from plumeline.sinks.database import ServingDatabase
from plumeline.sinks.history import DEFAULT_FILE_MB, compact_history
from plumeline.sinks.tables import DailyTable, Table
from plumeline.sources.feeds import Feed
from plumeline.sources.tables import read_sensor_lines
from plumeline.streaming import loaders
from plumeline.streaming.jobs import RunOptions, StreamingJob
from plumeline.streaming.monitor import (
    DEFAULT_MAX_LEAD_S,
    MonitorOutputs,
    monitor_backlog,
    start_monitor,
)

_FEEDS_HELP = """A FEED is kafka://SERVERS/TOPIC, text:FOLDER, or a folder of Parquet files.
Add ?start=latest to skip the messages already there, and batch_limit=N to bound a micro-batch."""
_CHECKPOINT_HELP = "where the job keeps its progress"

Arguments = argparse.Namespace


def _run_monitor(spark: SparkSession, args: Arguments) -> StreamingJob:
    """Detect leaks and faults on the live sensor feeds, and maintain rolling averages."""
    outputs, options, rules = (
        _dataclass_from_args(cls, args) for cls in (MonitorOutputs, RunOptions, Rules)
    )
    limits = {"idle_s": args.idle_s, "max_lead_s": args.max_lead_s}
    return start_monitor(
        spark, args.methane, args.temperature, outputs, options, rules, **limits
    )


def _run_monitor_backlog(spark: SparkSession, args: Arguments) -> None:
    """Run the monitor over stored sensor lines without treating any as late data."""
    lines = read_sensor_lines(spark, args.data)
    monitor_backlog(
        *lines,
        _dataclass_from_args(MonitorOutputs, args),
        args.checkpoint,
        _dataclass_from_args(Rules, args),
    )


def _run_load_status(spark: SparkSession, args: Arguments) -> StreamingJob:
    """Stream status messages into the current station status table."""
    store = loaders.StatusStore(spark, args.table, args.markers, _database(spark, args))
    return loaders.start_status_loader(
        spark, args.feed, store, _dataclass_from_args(RunOptions, args)
    )


def _run_load_averages(spark: SparkSession, args: Arguments) -> StreamingJob:
    """Stream rolling-average messages into the history table."""
    table = DailyTable(spark, args.table)
    return loaders.start_average_loader(
        spark,
        args.feed,
        table,
        _dataclass_from_args(RunOptions, args),
        _database(spark, args),
    )


def _run_serve(spark: SparkSession, args: Arguments) -> StreamingJob:
    """Continuously update both serving tables, the JSON snapshot and the map markers in one folder."""
    return loaders.start_dashboard_loaders(
        spark,
        args.status,
        args.averages,
        args.data,
        _dataclass_from_args(RunOptions, args),
    )


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in each daily partition of the history table. Stop its loader first."""
    compact_history(DailyTable(spark, args.table), args.file_mb)


def _run_archive(spark: SparkSession, args: Arguments) -> StreamingJob:
    """Archive all raw messages from the given feeds."""
    feeds = {name: Feed.parse(address) for name, address in args.feed}
    return loaders.start_archiver(
        spark, feeds, args.output, _dataclass_from_args(RunOptions, args)
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the serving tables from the archived readings."""
    backfill.rebuild_serving_tables(
        spark, args.data, args.output, _dataclass_from_args(Rules, args)
    )


def _run_scan_files(spark: SparkSession, args: Arguments) -> None:
    """Load logger files into typed tables."""
    sensor_files.scan_sensor_files(spark, args.source, args.output)


def _run_monitor_files(spark: SparkSession, args: Arguments) -> None:
    """Detect leaks and faults in logger files."""
    sensor_files.monitor_sensor_files(
        spark, args.source, args.output, _dataclass_from_args(Rules, args)
    )


def _run_score_faults(spark: SparkSession, args: Arguments) -> None:
    """Train a station fault model on inspections, and write its scores and evaluation metrics."""
    fault_scores.write_fault_scores(
        spark, args.data, args.output, _dataclass_from_args(Rules, args)
    )


def _run_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Export a status table as JSON for the dashboard."""
    exports.export_snapshot(Table(spark, args.table).read(), args.output)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query, and show its first rows or write the full result."""
    query = catalog()[args.name]
    rules = _dataclass_from_args(Rules, args)
    query_kwargs = {
        name: value
        for name in ("station_id", "as_of", "max_age_s")
        if (value := getattr(args, name)) is not None
    }
    query_kwargs |= {} if rules == DEFAULT_RULES else {"rules": rules}
    if (
        unsupported_params := query_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} does not depend on {', '.join(sorted(unsupported_params))}"
        )
    result_df = query(spark, args.data, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _database(spark: SparkSession, args: Arguments) -> ServingDatabase | None:
    return ServingDatabase(spark, args.database) if args.database else None


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _dataclass_from_args(cls: type, args: Arguments):
    """Instantiate a dataclass from the parsed arguments that match its field names."""
    return cls(**{field.name: getattr(args, field.name) for field in fields(cls)})


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    for rule in fields(Rules):
        help_text = f"{rule.metadata['meaning']} (default: {rule.default})"
        flag = f"--{rule.name.replace('_', '-')}"
        if isinstance(rule.default, bool):
            group.add_argument(flag, action="store_true", help=help_text)
        else:
            group.add_argument(
                flag,
                type=type(rule.default),
                default=rule.default,
                metavar="N",
                help=help_text,
            )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("running")
    group.add_argument(
        "--checkpoint", required=True, metavar="PATH", help=_CHECKPOINT_HELP
    )
    group.add_argument(
        "--every-s",
        type=int,
        default=0,
        metavar="N",
        help="seconds between micro-batches",
    )
    group.add_argument(
        "--available-now",
        action="store_true",
        help="end once the feeds are caught up with",
    )


def _add_database_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        metavar="JDBC_URL",
        help="also keep the table in this PostgreSQL database",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("outputs")
    group.add_argument(
        "--quarantine", required=True, metavar="PATH", help="table of rejected lines"
    )
    group.add_argument(
        "--status-feed",
        type=Feed.parse,
        metavar="FEED",
        help="feed for alerts and faults",
    )
    group.add_argument(
        "--average-feed",
        type=Feed.parse,
        metavar="FEED",
        help="feed for rolling averages",
    )
    group.add_argument(
        "--status-table", metavar="PATH", help="table of current station status"
    )
    group.add_argument(
        "--history-table", metavar="PATH", help="table of all rolling averages"
    )
    group.add_argument(
        "--journal", metavar="PATH", help="table of all alerts, faults and averages"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plumeline", description="Monitor a network of methane sensors."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *option_groups: Callable,
        feeds: Sequence[str] = (),
        **path_options: str,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.epilog = (
            _FEEDS_HELP
            if {_add_output_options, _add_run_options} & set(option_groups)
            else None
        )
        for feed in feeds:
            subparser.add_argument(
                f"--{feed}", required=True, type=Feed.parse, metavar="FEED"
            )
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        for add_group in option_groups:
            add_group(subparser)
        return subparser

    data_help = "folder of the stored tables"
    output_help = "folder for the results"
    source_help = "folder of logger files, or Parquet table of uploads"
    sensor_feeds = ["methane", "temperature"]
    monitor_parser = add_command(
        "monitor",
        _run_monitor,
        _add_output_options,
        _add_run_options,
        _add_rule_options,
        feeds=sensor_feeds,
    )
    monitor_parser.add_argument(
        "--idle-s",
        type=int,
        metavar="N",
        help="wait at most this long for an idle feed",
    )
    max_lead_help = (
        "reject lines dated this long after their arrival (default: %(default)s)"
    )
    monitor_parser.add_argument(
        "--max-lead-s",
        type=int,
        default=DEFAULT_MAX_LEAD_S,
        metavar="N",
        help=max_lead_help,
    )
    add_command(
        "monitor-backlog",
        _run_monitor_backlog,
        _add_output_options,
        _add_rule_options,
        data=data_help,
        checkpoint=_CHECKPOINT_HELP,
    )
    status_parser = add_command(
        "load-status",
        _run_load_status,
        _add_run_options,
        _add_database_option,
        feeds=["feed"],
        table="status table",
    )
    status_parser.add_argument(
        "--markers", metavar="PATH", help="also publish the map's markers here, as JSON"
    )
    add_command(
        "load-averages",
        _run_load_averages,
        _add_run_options,
        _add_database_option,
        feeds=["feed"],
        table="history table",
    )
    add_command(
        "serve",
        _run_serve,
        _add_run_options,
        feeds=["status", "averages"],
        data="folder of the serving tables",
    )
    compact_parser = add_command("compact", _run_compact, table="history table")
    compact_parser.add_argument(
        "--file-mb",
        type=float,
        default=DEFAULT_FILE_MB,
        metavar="N",
        help="size of a merged file",
    )
    archive_parser = add_command(
        "archive", _run_archive, _add_run_options, output="table of archived messages"
    )
    archive_parser.add_argument(
        "--feed", required=True, action="append", nargs=2, metavar=("NAME", "FEED")
    )
    add_command(
        "backfill", _run_backfill, _add_rule_options, data=data_help, output=output_help
    )
    add_command("scan-files", _run_scan_files, source=source_help, output=output_help)
    add_command(
        "monitor-files",
        _run_monitor_files,
        _add_rule_options,
        source=source_help,
        output=output_help,
    )
    add_command(
        "score-faults",
        _run_score_faults,
        _add_rule_options,
        data=data_help,
        output=output_help,
    )
    add_command(
        "snapshot", _run_snapshot, table="status table", output="folder of the export"
    )
    query_parser = add_command("query", _run_query, _add_rule_options, data=data_help)
    query_parser.add_argument(
        "name", choices=catalog(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--output", metavar="PATH", help="new folder for the result, as Parquet"
    )
    query_parser.add_argument(
        "--station-id",
        type=int,
        metavar="N",
        help="the one station whose series is wanted",
    )
    query_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        metavar="TIME",
        help="the ISO 8601 time by which freshness is judged",
    )
    query_parser.add_argument(
        "--max-age-s",
        type=int,
        metavar="N",
        help="the age from which a status is no longer fresh",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("plumeline").setLevel(logging.INFO)
    job = args.run(get_session(), args)
    if job is not None:
        with job:
            job.wait()
