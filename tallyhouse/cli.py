"""Command-line interface. See `python -m tallyhouse <command> --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.arrays.statistics import describe_and_verify
from tallyhouse.plans.crm import (
    exports,
    imports,
    layouts,
    loading,
    table_statistics,
    upkeep,
)
from tallyhouse.plans.games import publishing, stored_feed
from tallyhouse.plans.games.sinks import DatabaseSink, FeedSink, FolderSink
from tallyhouse.session import build_session
from tallyhouse.sources.generated import DEFAULT_SEED, generate_uniform_integers
from tallyhouse.sources.profiles import load_profile
from tallyhouse.sources.topics import open_topic
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import ingest
from tallyhouse.streaming.monitor import LagMonitor

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_TOPIC_HELP = "kafka://host:port/topic, or a folder that stands in for a topic"


def _statistics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute exact statistics of an integer column, verified by a differently partitioned run."""
    if args.input:
        df = spark.read.parquet(args.input)
    else:
        df = generate_uniform_integers(spark, args.generate, args.seed)
    return describe_and_verify(df, args.column, args.parallelism)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish every record of the game catalogue CSV as a keyed JSON message."""
    topic = open_topic(args.topic)
    publishing.publish_csv(spark, args.csv, topic, args.group_size)


def _open_sink(spark: SparkSession, args: Arguments) -> FeedSink:
    if args.sink_folder:
        return FolderSink(spark, args.sink_folder)
    return DatabaseSink(spark, load_profile(spark, args.sink_profile))


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream a topic into the detail and aggregate tables."""
    topic = open_topic(args.topic, args.batch_limit)
    sink = _open_sink(spark, args)
    query = ingest.start_feed(spark, topic, sink, args.checkpoint, args.follow)
    if args.metrics:
        LagMonitor(spark, topic, args.metrics).watch(query)
    query.awaitTermination()
    return stored_feed.newest_aggregates(sink)


def _feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the game feed end to end: publish the catalogue CSV and stream it into both tables."""
    topic = open_topic(args.topic)
    sink = _open_sink(spark, args)
    return ingest.run_from_csv(
        spark, args.csv, topic, sink, args.checkpoint, args.group_size, args.republish
    )


def _tiers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the feed's stored detail rows, per risk tier and in total."""
    return stored_feed.tier_counts(_open_sink(spark, args))


def _latest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the latest rows of the feed's aggregate table."""
    return stored_feed.newest_aggregates(_open_sink(spark, args), args.rows)


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the feed's detail table into fewer files, sorted by category."""
    return stored_feed.compact_details(FolderSink(spark, args.sink_folder))


def _load_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate and load a folder of CRM CSV files into four tables, and report on each file."""
    lines = imports.read_import_folder(spark, args.csv)
    return imports.load_csv(lines, Warehouse(spark, args.location))


def _check_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the invalid records that would cause a CRM CSV file to be rejected, with reasons."""
    return imports.bad_records(imports.read_import_folder(spark, args.csv))


def _load_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the four CRM tables from a connection profile's source into the warehouse."""
    source = load_profile(spark, args.profile)
    warehouse = loading.load_warehouse(spark, source, args.location, args.segments)
    return loading.compute_control_totals(warehouse)


def _crm(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the CRM pipeline end to end: validate CSV files, load the warehouse and build reports."""
    lines = imports.read_import_folder(spark, args.csv)
    return loading.run_crm_pipeline(lines, args.location, args.segments)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the three standard sales reports from the warehouse."""
    return loading.build_warehouse_reports(Warehouse(spark, args.location))


def _inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show each warehouse table's distribution key, row count per segment and skew."""
    return upkeep.inspect_warehouse(spark, args.location)


def _columns(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the CRM tables' stored column statistics: row count, null count, min and max."""
    return table_statistics.read_stored_statistics(spark, args.location)


def _export_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Aggregate CSV deal exports by file and stage, matched against the warehouse's accounts."""
    return exports.export_report(
        args.csv, Warehouse(spark, args.location).scan("accounts")
    )


def _rekey(spark: SparkSession, args: Arguments) -> DataFrame:
    """Change the distribution keys of warehouse tables and show the resulting row distribution."""
    keys = layouts.LAYOUTS[args.layout] if args.layout else dict(args.key)
    return layouts.rekey(Warehouse(spark, args.location, args.segments), keys)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a Spark SQL query, or EXPLAIN one, on the warehouse's tables."""
    result = Warehouse(spark, args.location).sql(args.query)
    if not args.query.lstrip().upper().startswith("EXPLAIN"):
        return result
    print(result.first().plan)
    return None


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one job on a folder of input tables."""
    job = discover_jobs()[args.job]
    option_names = (
        "output",
        "profile",
        "segments",
        "files_per_batch",
        "state_partitions",
    )
    options = {name: vars(args)[name] for name in option_names if vars(args)[name]}
    unsupported = options.keys() - inspect.signature(job).parameters.keys()
    if unsupported:
        raise SystemExit(f"{args.job} takes no --{min(unsupported).replace('_', '-')}")
    return job(spark, args.data, **options)


def _format_job_list() -> str:
    lines = [
        f"  {name}: {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    ]
    return "\n".join(["jobs:", *lines])


def _add_command(subparsers, action: Command, **options) -> argparse.ArgumentParser:
    name = action.__name__.strip("_").replace("_", "-")
    parser = subparsers.add_parser(
        name, help=action.__doc__, description=action.__doc__, **options
    )
    parser.set_defaults(action=action)
    return parser


def _add_statistics_command(subparsers) -> None:
    parser = _add_command(subparsers, _statistics)
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--input", help="a Parquet file or folder")
    input_group.add_argument(
        "--generate", type=int, metavar="SIZE", help="use this many seeded values"
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    parser.add_argument("--column", default="x")
    parser.add_argument(
        "--parallelism", type=int, default=16, help="chunks of the second run"
    )


def _add_feed_commands(subparsers) -> None:
    publish, consume, feed, tiers, latest, compact = (
        _add_command(subparsers, action)
        for action in (_publish, _ingest, _feed, _tiers, _latest, _compact)
    )
    for parser in (publish, feed):
        parser.add_argument(
            "--csv", required=True, help="the catalogue file, or a folder of them"
        )
        parser.add_argument(
            "--group-size", type=int, default=publishing.DEFAULT_GROUP_SIZE
        )
    for parser in (publish, consume, feed):
        parser.add_argument("--topic", required=True, help=_TOPIC_HELP)
    for parser in (consume, feed):
        parser.add_argument(
            "--checkpoint", required=True, help="the stream's checkpoint folder"
        )
    for parser in (consume, feed, tiers, latest):
        sink_group = parser.add_mutually_exclusive_group(required=True)
        sink_group.add_argument(
            "--sink-folder", help="keep the two tables as Parquet in this folder"
        )
        sink_group.add_argument(
            "--sink-profile", help="keep them in this profile's database"
        )
    compact.add_argument("--sink-folder", required=True)
    latest.add_argument("--rows", type=int, default=stored_feed.LATEST_ROWS)
    feed.add_argument(
        "--republish", action="store_true", help="send a sent catalogue again"
    )
    consume.add_argument(
        "--follow", action="store_true", help="keep waiting for new messages"
    )
    consume.add_argument(
        "--batch-limit", type=int, help="messages (or files) per micro-batch"
    )
    consume.add_argument(
        "--metrics", help="record each batch's rate and backlog in this folder"
    )


def _add_warehouse_commands(subparsers) -> None:
    check_csv, load_csv, load, crm, report, rekey, sql = (
        _add_command(subparsers, action)
        for action in (
            _check_csv,
            _load_csv,
            _load_warehouse,
            _crm,
            _report,
            _rekey,
            _sql,
        )
    )
    inspect_cmd, columns, export_report = (
        _add_command(subparsers, action)
        for action in (_inspect, _columns, _export_report)
    )
    for parser in (check_csv, load_csv, crm, export_report):
        parser.add_argument(
            "--csv", required=True, help="a folder of files such as deals_01.csv"
        )
    for parser in (
        load_csv,
        load,
        crm,
        report,
        rekey,
        sql,
        inspect_cmd,
        columns,
        export_report,
    ):
        parser.add_argument(
            "--location", required=True, help="the folder that holds the tables"
        )
    for parser in (load, crm, rekey):
        parser.add_argument("--segments", type=int, help="hash buckets per table")
    load.add_argument(
        "--profile", required=True, help="the source's connection profile"
    )
    key_group = rekey.add_mutually_exclusive_group(required=True)
    key_group.add_argument("--layout", choices=layouts.LAYOUTS)
    key_group.add_argument(
        "--key", nargs=2, action="append", metavar=("TABLE", "COLUMN")
    )
    sql.add_argument("query")


def _add_run_command(subparsers) -> None:
    parser = _add_command(
        subparsers,
        _run,
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", help="where a job that stores tables or models keeps them"
    )
    parser.add_argument(
        "--profile", help="the connection profile of a job that fills a database"
    )
    parser.add_argument(
        "--segments", type=int, help="hash buckets of a co-located join"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the size of a replay's micro-batches"
    )
    parser.add_argument(
        "--state-partitions", type=int, help="state stores of a new stream"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="result rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result here instead"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_statistics_command(subparsers)
    _add_feed_commands(subparsers)
    _add_warehouse_commands(subparsers)
    _add_run_command(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = args.action(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
