"""The command line: run a streaming job, load or maintain a table, or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tideledger.operators.inference import ARRAY, BOOLEAN, INTEGER, NUMBER, STRING
from tideledger.plans import get_query_catalog
from tideledger.session import build_session
from tideledger.sources.broker import DEFAULT_TOPIC, read_broker_stream
from tideledger.sources.datasets import MESSAGES, TRIP_FEED
from tideledger.sources.replay import read_folder_stream
from tideledger.streaming import ingest, monitors, timelines
from tideledger.streaming.job import RETAIN_COMMITS
from tideledger.tables import COPY_ON_WRITE, TABLE_TYPES, KeyedTable, TableSpec
from tideledger.tables.json_loader import load_json_files, load_json_lines

JOBS = {
    "events": ingest.EventIngest,
    "snapshots": ingest.SnapshotIngest,
    "payload-rows": ingest.PayloadRowIngest,
    "host-items": ingest.HostItemIngest,
    "host-reports": ingest.HostReportIngest,
    "devices": ingest.DeviceIngest,
    "route-metrics": monitors.RouteMetrics,
    "latest-reports": monitors.LatestReports,
    "drop-resends": monitors.ResendFilter,
    "hourly-counts": monitors.HourlyCounts,
    "sessions": timelines.HostSessions,
    "hardware-changes": timelines.HardwareChanges,
    "hardware-os-pairs": timelines.HardwareOsPairs,
}
READ_VIEW = "records"
KINDS = {
    "string": STRING,
    "integer": INTEGER,
    "number": NUMBER,
    "boolean": BOOLEAN,
    "array": ARRAY,
}

_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "Fraction": Fraction,
    "datetime": datetime.fromisoformat,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a broker topic, or on a folder that message files arrive in."""
    job_type = JOBS[args.job]
    job = job_type(spark, args.output, **_settings(job_type, args.set))
    if args.servers:
        messages = read_broker_stream(
            spark, args.servers, args.topic, dict(args.source_option)
        )
    else:
        messages = read_folder_stream(
            spark, MESSAGES, args.folder, **dict(args.source_option)
        )
    if args.catch_up:
        job.catch_up(messages, args.checkpoint)
    else:
        trigger = {"processingTime": args.every} if args.every else None
        job.start(messages, args.checkpoint, trigger).awaitTermination()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or update a table from JSON lines, going on after the last batch that it has."""
    files = {
        "max_file_bytes": args.max_file_bytes,
        "write_parallelism": args.write_parallelism,
    }
    spec = TableSpec(
        args.record_key, args.precombine, args.partition_by, args.table_type, **files
    )
    table = KeyedTable(spark, args.table, spec)
    expected = dict(args.kind)
    if args.format == "text":
        load_json_files(args.lines, table, args.instant, expected, args.replace)
    else:
        load_json_lines(
            spark.read.schema(TRIP_FEED.columns).parquet(*args.lines),
            table,
            expected,
            args.replace,
        )


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the rows of a data set into a table, as one commit. Unusable JSON lines are quarantined."""
    table = KeyedTable(spark, args.table)
    if args.format == "json":
        load_json_files([args.rows], table, args.instant)
    else:
        table.upsert(spark.read.parquet(args.rows), args.instant)


def delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the keys of a data set from a table, as one commit."""
    KeyedTable(spark, args.table).delete(
        spark.read.load(args.rows, args.format), args.instant
    )


def read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a table now, as of an instant or incrementally, optionally through SQL."""
    table = KeyedTable(spark, args.table)
    rows = (
        table.incremental(args.since, args.as_of)
        if args.since
        else table.snapshot(args.as_of)
    )
    if args.typed:
        rows = ingest.PayloadRowIngest.payload.typed(rows)
    if args.sql:
        rows.createOrReplaceTempView(READ_VIEW)
        rows = spark.sql(args.sql)
    _save_or_show(rows, args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on the tables of a payload-rows job: system_rows, clock_rows, os_rows, package_rows, quarantine."""
    ingest.PayloadRowIngest(spark, args.output).register_views()
    _save_or_show(spark.sql(args.statement), args)


def reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair and store what can be from the quarantine of a stopped payload-rows job."""
    job_type = ingest.PayloadRowIngest
    job_type(spark, args.output, **_settings(job_type, args.set)).reprocess_quarantine()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table's live rows to a new folder, as plain Parquet in name=value folders."""
    KeyedTable(spark, args.table).publish(args.target, args.as_of)


def versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the readable versions of a table."""
    for version in KeyedTable(spark, args.table).versions():
        print(version.number, version.instant, version.operation, sep="\t")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a table's logged changes into its base."""
    KeyedTable(spark, args.table).compact(args.drop_deletes)


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep only a table's latest commits readable, and list the folders that can then be removed."""
    table = KeyedTable(spark, args.table)
    table.clean(args.retain)
    for folder in table.unused_folders():
        print(folder)


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a table back to its state at an instant, with one new commit."""
    KeyedTable(spark, args.table).restore(args.instant)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of data sets."""
    run = get_query_catalog()[args.name]
    _save_or_show(run(spark, args.data_dir, **_settings(run, args.set)), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tideledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for name in positionals:
            added.add_argument(name)
        return added

    _add_stream_options(add(stream))
    _add_load_options(add(load, "table"))
    for write in (upsert, delete):
        writing = add(write, "table", "rows")
        writing.add_argument("--format", choices=("parquet", "json"), default="parquet")
        writing.add_argument("--instant", help="the commit's name; by default, now")
    reading = add(read, "table")
    reading.add_argument("--as-of", metavar="INSTANT", help="ignore later commits")
    reading.add_argument(
        "--since", metavar="INSTANT", help="only the records changed after this"
    )
    reading.add_argument("--sql", help=f"a statement over the view {READ_VIEW}")
    reading.add_argument(
        "--typed", action="store_true", help="infer the types of a payload-rows table"
    )
    _add_output_options(reading)
    _add_output_options(add(sql, "output", "statement"))
    _add_key_value_option(
        add(reprocess, "output"), "--set", "a setting that the job runs with"
    )
    add(publish, "table", "target").add_argument(
        "--as-of", metavar="INSTANT", help="ignore later commits"
    )
    add(versions, "table")
    add(compact, "table").add_argument(
        "--drop-deletes", action="store_true", help="forget deleted keys"
    )
    add(clean, "table").add_argument(
        "--retain", type=int, default=RETAIN_COMMITS, metavar="COMMITS"
    )
    add(restore, "table", "instant")
    querying = add(query)
    querying.add_argument(
        "name",
        choices=sorted(get_query_catalog()),
        metavar="name",
        help="one of: %(choices)s",
    )
    querying.add_argument("data_dir")
    _add_key_value_option(
        querying, "--set", "a parameter of the query, such as instant or target_dir"
    )
    _add_output_options(querying)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tideledger").setLevel(logging.INFO)
    args.command(spark or build_session(f"tideledger {args.command.__name__}"), args)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("output", help="the folder of the job's tables")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="the broker's host:port list")
    source.add_argument(
        "--folder", help="a folder of Parquet files with the message columns"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--checkpoint", help="by default, a folder in the output")
    _add_key_value_option(
        parser, "--source-option", "an option of Spark's stream reader"
    )
    _add_key_value_option(
        parser,
        "--set",
        "a setting of the job, such as table_type, max_file_bytes or retain_commits",
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--every",
        metavar="INTERVAL",
        help="the time between batches, such as '30 seconds'",
    )
    pace.add_argument(
        "--catch-up", action="store_true", help="stop once all arrived messages are in"
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("lines", nargs="+", help="files or folders")
    formats = "parquet: batches with line_id, batch_time and json_text; text: one delivery of plain lines"
    parser.add_argument(
        "--format", choices=("parquet", "text"), default="parquet", help=formats
    )
    parser.add_argument(
        "--instant", help="the commit of a text delivery; by default, now"
    )
    kinds = f"what a field has to hold, or else it is null: {', '.join(KINDS)}"
    parser.add_argument(
        "--kind",
        type=_field_kind,
        action="append",
        default=[],
        metavar="FIELD=KIND",
        help=kinds,
    )
    parser.add_argument("--record-key", nargs="+", required=True, metavar="FIELD")
    parser.add_argument("--precombine", nargs="+", default=[], metavar="FIELD")
    parser.add_argument("--partition-by", metavar="FIELD")
    parser.add_argument("--table-type", choices=TABLE_TYPES, default=COPY_ON_WRITE)
    parser.add_argument("--max-file-bytes", type=int)
    parser.add_argument("--write-parallelism", type=int, metavar="TASKS")
    parser.add_argument("--replace", action="store_true", help="start the table afresh")


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print this many rows"
    )
    output.add_argument(
        "--save", metavar="FOLDER", help="write all rows as Parquet to a new folder"
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, meaning: str
) -> None:
    parser.add_argument(
        option,
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _field_kind(text: str) -> tuple[str, frozenset[str]]:
    field, kind = _pair(text)
    if kind not in KINDS:
        raise argparse.ArgumentTypeError(
            f"a kind is one of {', '.join(KINDS)}; got {kind!r}"
        )
    return field, KINDS[kind]


def _settings(target: Callable, given: Sequence[tuple[str, str]]) -> dict[str, object]:
    """The given texts as optional arguments of a job or query, in the types that it declares."""
    parameters = inspect.signature(target).parameters.values()
    types = {
        p.name: p.annotation.removesuffix(" | None")
        for p in parameters
        if p.default is not p.empty
    }
    parsers = {
        name: _PARSERS[declared]
        for name, declared in types.items()
        if declared in _PARSERS
    }
    for name, _ in given:
        if name not in parsers:
            raise SystemExit(
                f"{target.__name__} has no setting {name}; its settings are {list(parsers)}"
            )
    return {name: parsers[name](text) for name, text in given}


def _save_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.show, truncate=False)
