"""Run jobs and built-in queries from the command line."""

import argparse
import datetime
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skytrace.jobs import loads, maps, merges, replay, rewrites, upkeep
from skytrace.jobs.bootstrap import bootstrap
from skytrace.operators import paths, sessions
from skytrace.operators.csv_records import REGISTRY_CSV, TYPES_CSV
from skytrace.plans.directory import find_queries
from skytrace.session import build_session
from skytrace.sources import catalog, files, layouts
from skytrace.sources.archives import read_archives
from skytrace.sources.csv_files import read_csv_records, with_export_date
from skytrace.sources.feed import read_capture, stream_capture, stream_feed
from skytrace.sources.tables import TableLayout, Table
from skytrace.sources.warehouse import Warehouse
from skytrace.streaming import ingest, monitors, tracks
from skytrace.streaming.runner import MAX_OUT_OF_ORDER_S, StreamJob, StreamOptions

BATCH_MEGABYTES = 4096

STREAM_JOBS = {
    "flat": (ingest.ingest_flat, layouts.FLAT),
    "nested": (ingest.ingest_nested, layouts.NESTED),
    "raw": (ingest.land_once, layouts.RAW_FEED),
    "late": (ingest.capture_late, layouts.LATE_MESSAGES),
    "rejects": (ingest.capture_rejects, layouts.QUARANTINED_PAYLOADS),
    "session-log": (ingest.log_sessions, layouts.SESSION_LOG),
    "health": (monitors.monitor_feed, layouts.FEED_HEALTH),
    "traffic": (monitors.count_traffic, layouts.WINDOW_TRAFFIC),
    "aircraft": (monitors.track_aircraft, layouts.LIVE_AIRCRAFT),
    "velocities": (tracks.pair_velocities, layouts.POSITION_VELOCITY),
    "segments": (tracks.draw_low_flying, layouts.LOW_SEGMENTS),
}
REPLAY_JOBS = {
    "flat": (replay.replay_flat, layouts.FLAT),
    "nested": (replay.replay_nested, layouts.NESTED),
}
LOOKUP_TABLES = {
    "types": (TYPES_CSV, layouts.AIRCRAFT_TYPES),
    "registry": (REGISTRY_CSV, layouts.REGISTRY),
}

PATH_OPTIONS = {
    "archive-folder": "folder that receives the Avro archives",
    "archives": "pattern of Avro archive files",
    "capture": "folder or pattern of captured text files",
    "checkpoint": "shared folder from which the stream resumes",
    "data": "dataset folder",
    "feed": "folder in which Parquet files of deliveries arrive",
    "files": "pattern of CSV files",
    "late": "the late message table",
    "registry": "the registry table",
    "registry-files": "pattern of registry CSV files",
    "root": "folder of the warehouse",
    "table": "the table: namespace.name, or a folder if it has a slash",
    "target": "the new table",
    "type-files": "pattern of aircraft type CSV files",
}


def _open(spark: SparkSession, name_or_path: str, layout: TableLayout) -> Table:
    """Open a table by name or path, creating it if it does not exist."""
    if "/" in name_or_path:
        return Table.open(spark, name_or_path, layout)
    namespace, _, name = name_or_path.rpartition(".")
    return Table.named(
        spark, namespace or spark.catalog.currentDatabase(), name, layout
    )


def _open_source_table(
    spark: SparkSession, name_or_path: str, layout: TableLayout
) -> Table:
    """Open an existing table for reading, without registering or modifying it."""
    path = (
        name_or_path
        if "/" in name_or_path
        else catalog.get_table_location(spark, name_or_path)
    )
    if not path or not files.exists(spark, path):
        raise SystemExit(f"there is no table {name_or_path}")
    return Table(spark, path, layout)


def _open_existing_table(
    spark: SparkSession, name_or_path: str, layout: TableLayout
) -> Table:
    """Open a table for writing, exiting if it does not exist."""
    _open_source_table(spark, name_or_path, layout)
    return _open(spark, name_or_path, layout)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    read_stream = stream_capture if args.text else stream_feed
    return read_stream(spark, args.feed, bytes_per_batch=args.batch_mb * 2**20)


def _stream_options(args: Namespace) -> StreamOptions:
    interval_s = 0 if args.finish else args.interval
    return StreamOptions(args.checkpoint, interval_s, args.disorder, args.echo)


def _await_job(job: StreamJob, args: Namespace) -> None:
    if args.finish:
        job.finish()
    else:
        job.query.awaitTermination()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a dataset directory."""
    _write_or_show(find_queries()[args.name].run(spark, args.data), args)


def run_bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Set up a warehouse, load lookups and history, and ingest the feed."""
    _, job = bootstrap(
        args.namespace,
        args.root,
        type_records=read_csv_records(spark, args.type_files),
        registry_records=read_csv_records(spark, args.registry_files),
        archives=read_archives(spark, args.archives),
        feed=_read_feed_stream(spark, args),
        options=_stream_options(args),
    )
    _await_job(job, args)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    start_job, layout = STREAM_JOBS[args.job]
    table = _open(spark, args.table, layout)
    _await_job(
        start_job(_read_feed_stream(spark, args), table, _stream_options(args)), args
    )


def run_alerts(spark: SparkSession, args: Namespace) -> None:
    """Start or resume the emergency alert stream."""
    registry = _open_source_table(spark, args.registry, layouts.REGISTRY).read()
    table = _open(spark, args.table, layouts.EMERGENCY_ALERTS)
    feed = _read_feed_stream(spark, args)
    _await_job(
        tracks.alert_emergencies(feed, table, _stream_options(args), registry), args
    )


def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Sessionize messages from captured text files and append them to a table."""
    job, layout = REPLAY_JOBS[args.form]
    table = _open(spark, args.table, layout)
    job(read_capture(spark, args.capture), table, args.gap, args.signed)


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files to a lookup table."""
    csv_format, layout = LOOKUP_TABLES[args.lookup]
    loads.load_csv_files(args.files, csv_format, _open(spark, args.table, layout))


def run_update_registry(spark: SparkSession, args: Namespace) -> None:
    """Upsert CSV exports, with a yyyyMMdd date in their file names, into the registry table."""
    records = with_export_date(read_csv_records(spark, args.files))
    merges.upsert_registry(records, _open(spark, args.table, layouts.REGISTRY))


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Append Avro archives to the flat table."""
    loads.backfill_files(args.archives, _open(spark, args.table, layouts.FLAT))


def run_merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge the captured late messages into the flat table's sessions."""
    late_messages = _open_source_table(spark, args.late, layouts.LATE_MESSAGES).read()
    merges.merge_messages(
        late_messages, _open_existing_table(spark, args.table, layouts.FLAT)
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a flat table's loads into a single load in another directory."""
    flat = _open_source_table(spark, args.table, layouts.FLAT).read()
    rewrites.compact(flat, _open(spark, args.target, layouts.FLAT))


def run_recluster(spark: SparkSession, args: Namespace) -> None:
    """Compact the small loads in each day partition in place, without stopping streams."""
    upkeep.recluster(
        _open_existing_table(spark, args.table, STREAM_JOBS[args.form][1]), args.day
    )


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Move the flat table's old day partitions to Avro archives that a backfill can restore."""
    table = _open_existing_table(spark, args.table, layouts.FLAT)
    upkeep.archive_days(table, args.archive_folder, args.before)


def run_paths(spark: SparkSession, args: Namespace) -> None:
    """Build a map layer of a day's most densely tracked flight paths."""
    table = _open_source_table(spark, args.table, layouts.FLAT)
    flat = table.read_day(args.day)
    registry = _open_source_table(spark, args.registry, layouts.REGISTRY)
    options = args.day, args.limit, args.strict, table.reports
    _write_or_show(maps.flight_path_layer(flat, registry.read(), *options), args)


def run_segments(spark: SparkSession, args: Namespace) -> None:
    """Build a map layer of a day's low-altitude segments."""
    table = _open_source_table(spark, args.table, layouts.FLAT)
    options = args.day, args.ceiling, args.strict, table.reports
    _write_or_show(maps.low_altitude_layer(table.read_day(args.day), *options), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skytrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=inspect.getdoc(handler))
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=PATH_OPTIONS[option]
            )
        if "table" in path_options:
            subparser.add_argument(
                "--root", help="warehouse to declare, if no metastore knows it"
            )
        if {"table", "root"}.intersection(path_options):
            subparser.add_argument(
                "--namespace", default="flights", help="of the warehouse"
            )
        return subparser

    query_parser = add_command("query", run_query, "data")
    query_parser.add_argument("name", choices=sorted(find_queries()), metavar="name")

    source_options = ("type-files", "registry-files", "archives", "feed")
    bootstrap_parser = add_command(
        "bootstrap", run_bootstrap, "root", *source_options, "checkpoint"
    )
    stream_parser = add_command("stream", run_stream, "feed", "table", "checkpoint")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    alerts_parser = add_command(
        "alerts", run_alerts, "feed", "registry", "table", "checkpoint"
    )
    for command in (bootstrap_parser, stream_parser, alerts_parser):
        command.add_argument(
            "--text", action="store_true", help="the feed's files are text lines"
        )
        command.add_argument(
            "--interval", type=float, default=60, help="seconds between batches"
        )
        command.add_argument(
            "--disorder", type=float, default=MAX_OUT_OF_ORDER_S, help="seconds to wait"
        )
        command.add_argument(
            "--batch-mb", type=int, default=BATCH_MEGABYTES, help="input per batch"
        )
        command.add_argument(
            "--echo", action="store_true", help="print every written row"
        )
        command.add_argument(
            "--finish", action="store_true", help="close all and stop at the end"
        )

    replay_parser = add_command("replay", run_replay, "capture", "table")
    replay_parser.add_argument("form", choices=REPLAY_JOBS)
    replay_parser.add_argument(
        "--gap", type=float, default=sessions.GAP_S, help="seconds of silence"
    )
    replay_parser.add_argument(
        "--signed", action="store_true", help="accept negative values"
    )

    add_command("load", run_load, "files", "table").add_argument(
        "lookup", choices=LOOKUP_TABLES
    )
    add_command("update-registry", run_update_registry, "files", "table")
    add_command("backfill", run_backfill, "archives", "table")
    add_command("merge-late", run_merge_late, "late", "table")
    add_command("compact", run_compact, "table", "target")
    recluster_parser = add_command("recluster", run_recluster, "table")
    day_partitioned_jobs = [
        name for name, (_, layout) in STREAM_JOBS.items() if layout.day
    ]
    recluster_parser.add_argument(
        "--form",
        choices=day_partitioned_jobs,
        default="flat",
        help="the stream that writes it",
    )
    recluster_parser.add_argument(
        "--day", type=datetime.date.fromisoformat, help="only this day"
    )
    archive_parser = add_command("archive", run_archive, "table", "archive-folder")
    archive_parser.add_argument(
        "--before", type=datetime.date.fromisoformat, required=True
    )

    paths_parser = add_command("paths", run_paths, "table", "registry")
    paths_parser.add_argument("--limit", type=int, default=paths.TOP_PATHS)
    segments_parser = add_command("segments", run_segments, "table")
    segments_parser.add_argument(
        "--ceiling", type=int, default=paths.CEILING_FT, help="feet"
    )
    for layer_parser in (paths_parser, segments_parser):
        layer_parser.add_argument(
            "--day", type=datetime.date.fromisoformat, required=True
        )
        layer_parser.add_argument(
            "--strict", action="store_true", help="fail on impossible coordinates"
        )
    for output_parser in (query_parser, paths_parser, segments_parser):
        output_parser.add_argument(
            "--output", help="new Parquet folder; by default rows are printed"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name:30}{query.purpose}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(f"skytrace {args.command}")
    if "table" in args and args.root:
        Warehouse.create(spark, args.namespace, args.root)
    args.run(spark, args)
