"""Statistics and alerts for a police incident feed.

A TOPIC is kafka://host:port/name?partitions=N[&option=value], or folder[?partitions=N] for a file-backed topic.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.counters import DEFAULT_THRESHOLD
from blotter.functions.times import WEEKLY_WINDOWS, WindowConfig
from blotter.jobs.archive import IncidentRegistry
from blotter.jobs.backfill import backfill_anomalies, backfill_stats
from blotter.jobs.export import export_archive
from blotter.jobs.readback import read_back
from blotter.jobs.repair import RepairableStats
from blotter.jobs.replay import FolderReplay, replay_folder
from blotter.operators.files import EXPORT_PATTERN
from blotter.operators.published import ALERT_HISTORY, LATEST_STATS
from blotter.plans.catalog import all_queries
from blotter.session import build_session
from blotter.sources.capture import ARCHIVE_SCHEMA
from blotter.sources.codes import load_invalid_code_lines, load_codes
from blotter.sources.files import TextFolder
from blotter.sources.inputs import FolderSource, TopicSource
from blotter.sources.tables import read_table, write_table
from blotter.sources.topics import open_topic
from blotter.streaming.alerts import AlertRule, AlertStream, Clock, Notify
from blotter.streaming.application import Application
from blotter.streaming.corrections import CorrectedStatsStream
from blotter.streaming.follow import TopicLog
from blotter.streaming.history import CorrectionHistory
from blotter.streaming.ingest import FILES_PER_BATCH, FolderIngest
from blotter.streaming.job import read_problems, reset
from blotter.streaming.published import TopicMirror
from blotter.streaming.repeats import DeduplicationStream
from blotter.streaming.statistics import StatsStream

Handler = Callable[[SparkSession, Namespace], None]

PUBLISHED_TABLE_SPECS = {"stats": LATEST_STATS, "alerts": ALERT_HISTORY}
CLOCKS = {clock.name.lower(): clock for clock in Clock}

OPTIONS = {
    "--input": dict(
        required=True, metavar="TOPIC", help="the topic to read from its beginning"
    ),
    "--output": dict(required=True, metavar="TOPIC", help="the topic to publish to"),
    "--stats-output": dict(
        required=True, metavar="TOPIC", help="the topic for the statistics"
    ),
    "--alert-output": dict(
        required=True, metavar="TOPIC", help="the topic for the alerts"
    ),
    "--table": dict(required=True, metavar="PATH", help="the folder of the table"),
    "--results": dict(
        required=True,
        metavar="PATH",
        help="the folder below which the result tables go",
    ),
    "--folder": dict(
        required=True, metavar="PATH", help="the folder of exported files"
    ),
    "--header-lines": dict(
        type=int,
        default=1,
        metavar="N",
        help="lines to skip in each file (%(default)s)",
    ),
    "--pattern": dict(
        default=EXPORT_PATTERN, help="the names of the files to take (%(default)s)"
    ),
    "--pause": dict(
        type=float,
        default=0,
        metavar="SECONDS",
        help="wait this long between files (%(default)s)",
    ),
    "--record": dict(
        metavar="PATH",
        help="note the files taken in this folder, and skip those noted there",
    ),
    "--max-files": dict(
        type=int, metavar="N", help="stop after so many files; needs --record"
    ),
    "--files-per-batch": dict(
        type=int,
        default=FILES_PER_BATCH,
        metavar="N",
        help="files at a time (%(default)s)",
    ),
    "--until": dict(
        type=int, metavar="OFFSET", help="take only the messages before this offset"
    ),
    "--step-messages": dict(
        type=int,
        metavar="N",
        help="work off a backlog so many at a time (a million a core)",
    ),
    "--codes": dict(required=True, metavar="PATH", help="the offense code file"),
    "--quoted-codes": dict(
        action="store_true", help="read the code file as proper CSV"
    ),
    "--days": dict(
        type=int,
        default=WEEKLY_WINDOWS.days,
        help="the length of a window (%(default)s)",
    ),
    "--threshold": dict(
        type=float,
        default=DEFAULT_THRESHOLD,
        help="the percentage to exceed (%(default)s)",
    ),
    "--slide-days": dict(
        type=int,
        metavar="DAYS",
        help="start a window this often (when the last one ends)",
    ),
    "--grace-hours": dict(
        type=int,
        default=0,
        metavar="HOURS",
        help="wait for late incidents (%(default)s)",
    ),
    "--clock": dict(
        choices=CLOCKS,
        help="window by the incident's date or by its arrival (%(default)s)",
    ),
    "--notify": dict(
        type=Notify,
        choices=list(Notify),
        default=Notify.INCIDENT,
        help="when to alert (%(default)s)",
    ),
    "--state": dict(
        required=True,
        metavar="PATH",
        help="the folder for the job's state and read position",
    ),
    "--follow": dict(
        type=float,
        metavar="SECONDS",
        help="keep looking for input this often (stop at its end)",
    ),
    "--restore": dict(
        metavar="TOPIC", help="begin with the latest counters that were published there"
    ),
    "--archive": dict(
        metavar="PATH", help="first build the table anew from these Parquet records"
    ),
    "--records": dict(
        required=True, metavar="PATH", help="the archive's Parquet records"
    ),
    "--kind": dict(
        required=True, choices=PUBLISHED_TABLE_SPECS, help="what the topic holds"
    ),
    "--capture": dict(
        required=True, metavar="PATH", help="the folder of captured Parquet tables"
    ),
    "--save": dict(metavar="PATH", help="store the whole result as a table"),
    "--rows": dict(
        type=int, default=20, metavar="N", help="print this many rows (%(default)s)"
    ),
    "name": dict(
        choices=sorted(all_queries()), metavar="NAME", help="one of: %(choices)s"
    ),
}

CODE_OPTIONS = ("--codes", "--quoted-codes")
FEED_OPTIONS = ("--input", *CODE_OPTIONS, "--until", "--step-messages")
FILE_OPTIONS = ("--folder", "--header-lines", "--pattern")
STREAM_OPTIONS = ("--state", "--follow")
ALERT_RULE_OPTIONS = (
    "--days",
    "--threshold",
    "--slide-days",
    "--grace-hours",
    "--clock",
    "--notify",
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="blotter", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Handler, *options: str, **defaults: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(handler=handler, **defaults)

    add_command(
        "replay",
        _replay,
        *FILE_OPTIONS,
        "--output",
        "--pause",
        "--record",
        "--max-files",
    )
    add_command(
        "run",
        _run,
        *FEED_OPTIONS,
        "--stats-output",
        "--alert-output",
        *ALERT_RULE_OPTIONS,
        *STREAM_OPTIONS,
        clock="broker",
    )
    add_command(
        "stats",
        _stats,
        *FEED_OPTIONS,
        "--output",
        "--table",
        "--restore",
        *STREAM_OPTIONS,
    )
    add_command(
        "alerts",
        _alerts,
        *FEED_OPTIONS,
        "--output",
        *ALERT_RULE_OPTIONS,
        *STREAM_OPTIONS,
        clock="event",
    )
    add_command(
        "corrected-stats", _corrected_stats, *FEED_OPTIONS, "--table", *STREAM_OPTIONS
    )
    add_command("history", _history, *FEED_OPTIONS, "--results", *STREAM_OPTIONS)
    add_command("log", _log_messages, "--input", "--results", *STREAM_OPTIONS)
    add_command("drop-repeats", _deduplicate, "--input", "--output", *STREAM_OPTIONS)
    add_command(
        "ingest",
        _ingest,
        *FILE_OPTIONS,
        *CODE_OPTIONS,
        "--table",
        "--files-per-batch",
        *STREAM_OPTIONS,
    )
    add_command("mirror", _mirror, "--input", "--kind", "--table", *STREAM_OPTIONS)
    add_command("problems", _show_errors, "--state", "--rows")
    add_command("reset", _reset, "--state")
    add_command(
        "backfill-stats", _backfill_stats, *FILE_OPTIONS, *CODE_OPTIONS, "--results"
    )
    add_command(
        "backfill-alerts",
        _backfill_alerts,
        *FILE_OPTIONS,
        *CODE_OPTIONS,
        "--results",
        "--days",
        "--threshold",
    )
    add_command("merge", _merge, "--archive", "--input", "--results")
    add_command("repair", _repair, "--input", *CODE_OPTIONS, "--results")
    add_command("export", _export_archive, "--records", "--results")
    add_command("read-back", _read_back, "--input", "--kind", "--results", "--rows")
    add_command("check-codes", _check_codes, *CODE_OPTIONS, "--rows")
    add_command("query", _query, "name", "--capture", "--save", "--rows")
    add_command("show", _show, "--table", "--rows")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with an error message and status 2 if arguments are missing or invalid."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.handler(build_session(f"blotter-{args.command}", args.master), args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of each file in a folder, in file name order, skipping headers."""
    if args.record:
        FolderReplay(spark, _build_folder(args), args.output, args.record).run(
            args.pause, args.max_files
        )
    elif args.max_files is None:
        replay_folder(spark, _build_folder(args), args.output, args.pause)
    else:
        raise ValueError("a replay that stops early needs --record to go on from")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the full application, publishing per-incident statistics updates and alerts."""
    Application(
        spark,
        _build_feed(args),
        args.stats_output,
        args.alert_output,
        args.state,
        _build_alert_rule(args),
    ).run(args.follow)


def _stats(spark: SparkSession, args: Namespace) -> None:
    """Maintain a monthly statistics table and publish the groups that change."""
    job = StatsStream(spark, _build_feed(args), args.output, args.state, args.table)
    if args.restore:
        job.restore(args.restore)
    job.run(args.follow)


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Publish alerts for districts whose index crime percentage in a window exceeds the threshold."""
    AlertStream(
        spark, _build_feed(args), args.output, args.state, _build_alert_rule(args)
    ).run(args.follow)


def _corrected_stats(spark: SparkSession, args: Namespace) -> None:
    """Maintain monthly statistics that count only the latest version of each incident."""
    CorrectedStatsStream(spark, _build_feed(args), args.table, args.state).run(
        args.follow
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """Store every version of each incident with the offset range in which it was valid."""
    CorrectionHistory(spark, _build_feed(args), args.results, args.state).run(
        args.follow
    )


def _log_messages(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic from the beginning and store its raw messages with sequence numbers and timestamps."""
    TopicLog(spark, args.input, args.results, args.state).run(args.follow)


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a topic, forwarding only the first occurrence of each line."""
    DeduplicationStream(spark, args.input, args.output, args.state).run(args.follow)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge each file that arrives in a folder into a statistics table, exactly once."""
    FolderIngest(
        spark, _export(args), args.table, args.state, args.files_per_batch
    ).run(args.follow)


def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest values from an output topic."""
    TopicMirror(
        spark, args.input, PUBLISHED_TABLE_SPECS[args.kind], args.table, args.state
    ).run(args.follow)


def _show_errors(spark: SparkSession, args: Namespace) -> None:
    """Print the rejected lines, invalid dates and malformed messages recorded by a stream."""
    _print_rows(read_problems(spark, args.state), args)


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Move a stopped stream's state and output to backup paths so it restarts from scratch."""
    for path in reset(spark, args.state):
        print(f"set aside as {path}")


def _backfill_stats(spark: SparkSession, args: Namespace) -> None:
    """Compute monthly statistics for an entire folder in one batch."""
    backfill_stats(spark, _export(args), args.results)


def _backfill_alerts(spark: SparkSession, args: Namespace) -> None:
    """Detect anomalous windows for an entire folder in one batch."""
    backfill_anomalies(spark, _export(args), args.results, args.days, args.threshold)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a topic's new and corrected incidents into the table of current incident versions."""
    messages = open_topic(spark, args.input).read()
    registry = IncidentRegistry(spark, args.results)
    if args.archive:
        registry.load(spark.read.parquet(args.archive))
    registry.merge(messages)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Compute a topic's monthly statistics, repairing lines with incorrect delimiters or date formats."""
    job = RepairableStats(spark, args.results)
    codes = load_codes(spark, args.codes, args.quoted_codes)
    job.count(open_topic(spark, args.input).read(), codes)
    job.repair(codes)


def _export_archive(spark: SparkSession, args: Namespace) -> None:
    """Export archive records as feed files in event-time order, ready for replay."""
    print(
        f"exported to {export_archive(spark.read.schema(ARCHIVE_SCHEMA).parquet(args.records), args.results).path}"
    )


def _read_back(spark: SparkSession, args: Namespace) -> None:
    """Decode every message in an output topic into a table."""
    _print_rows(
        read_back(
            spark,
            args.input,
            PUBLISHED_TABLE_SPECS[args.kind].message_format,
            args.results,
        ),
        args,
    )


def _check_codes(spark: SparkSession, args: Namespace) -> None:
    """Print the invalid lines in an offense code file, whose codes would be treated as unlisted."""
    _print_rows(load_invalid_code_lines(spark, args.codes, args.quoted_codes), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined job or report on captured feed data."""
    result = all_queries()[args.name](spark, args.capture)
    _print_rows(write_table(result, args.save) if args.save else result, args)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print rows from a job's output table."""
    _print_rows(read_table(spark, args.table), args)


def _build_feed(args: Namespace) -> TopicSource:
    return TopicSource(
        args.input, args.codes, args.quoted_codes, args.until, args.step_messages
    )


def _build_folder(args: Namespace) -> TextFolder:
    return TextFolder(args.folder, args.pattern, args.header_lines)


def _export(args: Namespace) -> FolderSource:
    return FolderSource(_build_folder(args), args.codes, args.quoted_codes)


def _build_alert_rule(args: Namespace) -> AlertRule:
    window_config = WindowConfig(args.days, args.slide_days, args.grace_hours)
    return AlertRule(window_config, args.threshold, CLOCKS[args.clock], args.notify)


def _print_rows(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)
