"""Command-line interface for running the monitor, a single stream, a maintenance job or a query."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.intake import FileReplay
from airtally.operators.offsets import (
    positions_in_hashes,
    saved_positions,
    start_positions,
)
from airtally.periods import DayRange
from airtally.plans import (
    deployments,
    failure_analysis,
    ingest,
    latency_analysis,
    log_positions,
    order_analysis,
    reporting,
    streams,
    upkeep,
    volume_analysis,
)
from airtally.session import build_session
from airtally.sinks.hash_stores import HashStore, RemoteHashStore, ParquetHashStore
from airtally.sinks.hashes import make_redis_factory
from airtally.sinks.jdbc import Database
from airtally.sources.kafka import KafkaTopic
from airtally.sources.stored_log import read_log_stream, read_log
from airtally.sources.text_files import read_log_files, read_province_file
from airtally.streaming.alerts import FailureRateAlerts
from airtally.streaming.bursts import FailureBursts
from airtally.streaming.consumer import DEFAULT_GROUP, Consumer
from airtally.streaming.job import StreamJob
from airtally.streaming.monitor import Monitor
from airtally.streaming.outcomes import RequestOutcomes
from airtally.streaming.rankings import MOST_FAILURES, MOST_ORDERS, LiveRanking
from airtally.streaming.report_feed import (
    FailureFeed,
    HourlyVolumeFeed,
    RequestVolumeFeed,
)
from airtally.streaming.running_totals import (
    ClosedMinuteTrend,
    DeduplicatedTotals,
    RunningCounters,
)

STREAMS = {
    "counters": RunningCounters,
    "hourly-volume": HourlyVolumeFeed,
    "deduplicated-totals": DeduplicatedTotals,
    "closed-minute-trend": ClosedMinuteTrend,
    "failure-bursts": FailureBursts,
    "request-outcomes": RequestOutcomes,
    "progress": Consumer,
}
PROVINCE_STREAMS = {
    "failures": FailureFeed,
    "request-volume": RequestVolumeFeed,
    "failure-rate-alerts": FailureRateAlerts,
    "daily-leaderboard": partial(LiveRanking, kind=MOST_ORDERS),
    "top-per-trigger": partial(
        LiveRanking, kind=MOST_ORDERS, trigger=streams.TRIGGER_INTERVAL
    ),
    "failing-per-trigger": partial(
        LiveRanking, kind=MOST_FAILURES, trigger=streams.TRIGGER_INTERVAL
    ),
}


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _discover_queries(
    reporting,
    streams,
    deployments,
    ingest,
    log_positions,
    upkeep,
    order_analysis,
    latency_analysis,
    failure_analysis,
    volume_analysis,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airtally",
        description="Monitoring and analytics for mobile top-up orders.",
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], summary: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    def add_maintenance_command(
        name: str, job: Callable[..., DataFrame], summary: str
    ) -> ArgumentParser:
        subparser = add_command(name, partial(_upkeep, job), summary)
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder of the job's own tables"
        )
        return subparser

    monitor = _add_stream_options(
        add_command(
            "monitor", _monitor, "feed the counters and all report tables from the log"
        )
    )
    monitor.add_argument(
        "--provinces", required=True, help="text file of '<code> <name>' lines"
    )
    monitor.add_argument(
        "--group", default=DEFAULT_GROUP, help="consumer group (default: %(default)s)"
    )
    monitor.add_argument(
        "--saved-offsets",
        help="Parquet table of commits or of offset hashes to begin from",
    )
    monitor.add_argument(
        "--saved-counters", help="Parquet table of counters to go on from"
    )
    monitor.add_argument(
        "--jdbc",
        help="JSON file with the 'url' and 'properties' of a database for the reports",
    )
    monitor.add_argument(
        "--dashboards",
        action="store_true",
        help="use the existing dashboards' tables and columns",
    )
    store_group = monitor.add_mutually_exclusive_group()
    store_group.add_argument(
        "--redis",
        help="URL of a Redis whose counters and offsets to take over and keep current",
    )
    store_group.add_argument(
        "--store", help="folder of a Parquet table that serves the same purpose"
    )

    stream = _add_stream_options(
        add_command("stream", _stream, "run one streaming job")
    )
    stream.add_argument("job", choices=[*STREAMS, *PROVINCE_STREAMS])
    stream.add_argument(
        "--provinces",
        help="text file of '<code> <name>' lines, for jobs that name provinces",
    )

    backfill = add_maintenance_command(
        "backfill",
        upkeep.backfill_reports_from_archive,
        "rebuild all reports from the archive",
    )
    backfill.add_argument("--first-day", help="yyyyMMdd (default: from the beginning)")
    backfill.add_argument("--last-day", help="yyyyMMdd (default: to the end)")
    top_failing = add_maintenance_command(
        "top-failing",
        upkeep.daily_top_failing_provinces,
        "store the daily failure ranking",
    )
    top_failing.add_argument("--day", help="yyyyMMdd (default: all days)")
    merge = add_maintenance_command(
        "merge-minutes",
        upkeep.merge_minute_report,
        "merge the log into the minute report",
    )
    merge.add_argument(
        "--increment",
        required=True,
        help="a name for this log; each name is merged only once",
    )
    add_maintenance_command(
        "compact-minutes",
        upkeep.compact_minute_report,
        "compact the insert-only minute report",
    )
    add_maintenance_command(
        "validate",
        upkeep.quarantine_bad_messages,
        "split the log into valid and rejected messages",
    )
    add_maintenance_command(
        "archive",
        upkeep.archive_log_messages,
        "move the log into the long-term archive",
    )
    add_maintenance_command(
        "repair-counters",
        upkeep.repair_counters_from_archive,
        "recompute counters from the archive",
    )
    add_maintenance_command(
        "reprocess",
        upkeep.reprocess_quarantine,
        "win back rejected messages whose fee is known",
    )
    status = add_maintenance_command(
        "order-status",
        upkeep.order_status_upsert,
        "bring each order's state up to date",
    )
    status.add_argument(
        "--fold",
        action="store_true",
        help="then rewrite the table with one row per order",
    )
    add_maintenance_command(
        "restate",
        upkeep.late_data_restatement,
        "correct daily figures for late notifications",
    )
    add_maintenance_command(
        "distinct-orders",
        order_analysis.approx_distinct_orders,
        "store daily sketches of order numbers",
    )

    replay = add_command("replay", _replay, "recover the facts from plain log files")
    replay.add_argument(
        "--files",
        required=True,
        help="folder tree of JSON lines, with a <yyyyMMdd> folder per day",
    )
    replay.add_argument(
        "--output", required=True, help="folder of the job's own tables"
    )

    _add_job_options(
        add_command(
            "pack", _pack, "gather the small files of a streaming job's appended tables"
        )
    )
    _add_job_options(
        add_command(
            "superseded",
            _superseded,
            "list the folders that a streaming job no longer needs",
        )
    )

    query = _add_result_options(add_command("query", _query, "run a ready-made query"))
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )

    forecast = _add_result_options(
        add_command("forecast", _forecast, "forecast each province's hourly volume")
    )
    forecast.add_argument(
        "--learn",
        required=True,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="days to learn from",
    )
    forecast.add_argument(
        "--days",
        required=True,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="days to forecast",
    )
    return parser


def _add_result_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        help="new Parquet folder for the whole result (default: show the first rows)",
    )
    return parser


def _add_job_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("job", choices=["monitor", *STREAMS, *PROVINCE_STREAMS])
    parser.add_argument(
        "--output", required=True, help="folder of the job's checkpoint and tables"
    )
    parser.add_argument(
        "--dashboards", action="store_true", help="the monitor runs with this option"
    )
    return parser


def _add_stream_options(parser: ArgumentParser) -> ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--log", help="Parquet file or folder of log records to follow"
    )
    source_group.add_argument(
        "--kafka",
        help="JSON file with the topic's 'servers', 'name', 'partitions' and 'options'",
    )
    parser.add_argument(
        "--output", required=True, help="folder of the job's checkpoint and tables"
    )
    parser.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="where a new job begins in partitions without a saved offset (default: %(default)s)",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", help="time between batches (default: '3 seconds' for most jobs)"
    )
    trigger_group.add_argument(
        "--catch-up", action="store_true", help="process what has arrived, then stop"
    )
    return parser


def _monitor(spark: SparkSession, options: Namespace) -> None:
    database = Database(**_read_json(options.jdbc)) if options.jdbc else None
    provinces = read_province_file(spark, options.provinces)
    store = _open_hash_store(spark, options)
    monitor = Monitor(
        spark,
        options.output,
        provinces,
        options.group,
        database,
        store,
        options.dashboards,
    )
    if options.saved_counters:
        monitor.counters.seed(spark.read.parquet(options.saved_counters))
    elif store:
        monitor.counters.seed(store.counters())
    saved_offsets = None
    if options.saved_offsets:
        offsets_df = spark.read.parquet(options.saved_offsets)
        saved_offsets = (
            positions_in_hashes if "hash_key" in offsets_df.columns else saved_positions
        )(offsets_df, options.group)
    elif store:
        saved_offsets = store.positions(options.group)
    _run_streaming_job(monitor, options, saved_offsets)


def _open_hash_store(spark: SparkSession, options: Namespace) -> HashStore | None:
    if options.redis:
        return RemoteHashStore(spark, make_redis_factory(options.redis))
    return ParquetHashStore(spark, options.store) if options.store else None


def _stream(spark: SparkSession, options: Namespace) -> None:
    if options.job in STREAMS:
        job = STREAMS[options.job](spark, options.output)
    elif options.provinces:
        job = PROVINCE_STREAMS[options.job](
            spark, options.output, read_province_file(spark, options.provinces)
        )
    else:
        raise SystemExit(f"The job {options.job} needs --provinces.")
    _run_streaming_job(job, options)


def _run_streaming_job(
    job: StreamJob, options: Namespace, saved_offsets: DataFrame | None = None
) -> None:
    if options.kafka:
        records = KafkaTopic(**_read_json(options.kafka)).follow(
            job.spark, saved_offsets, options.start
        )
    else:
        job.begin_at(
            start_positions(
                read_log(job.spark, options.log), saved_offsets, options.start
            )
        )
        records = read_log_stream(job.spark, options.log)
    if options.catch_up:
        job.catch_up(records)
    else:
        job.start(records, options.interval).awaitTermination()


def _upkeep(
    job: Callable[..., DataFrame], spark: SparkSession, options: Namespace
) -> None:
    parameters = inspect.signature(job).parameters
    job(
        spark,
        options.tables,
        **{name: value for name, value in vars(options).items() if name in parameters},
    ).show()


def _replay(spark: SparkSession, options: Namespace) -> None:
    replay = FileReplay(spark, options.output)
    replay.load(read_log_files(spark, options.files))
    replay.summary().orderBy("arrival_day").show()


def _pack(spark: SparkSession, options: Namespace) -> None:
    _load_stream_job(spark, options).pack()


def _superseded(spark: SparkSession, options: Namespace) -> None:
    for folder in _load_stream_job(spark, options).superseded_folders():
        print(folder)


def _load_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    monitor_factory = partial(Monitor, dashboard_layout=options.dashboards)
    job_factory = {"monitor": monitor_factory, **STREAMS, **PROVINCE_STREAMS}[
        options.job
    ]
    return (
        job_factory(spark, options.output)
        if options.job in STREAMS
        else job_factory(spark, options.output, provinces=None)
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(QUERIES[options.name](spark, options.tables), options)


def _forecast(spark: SparkSession, options: Namespace) -> None:
    periods = DayRange(*options.learn), DayRange(*options.days)
    _write_or_show(
        volume_analysis.forecast_hourly_volume(spark, options.tables, *periods), options
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))
