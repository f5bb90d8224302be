"""Load, validate and analyse a registry of electric vehicles with Apache Spark.

The exit status is 0 on success, 1 if a stage fails and 2 for invalid arguments.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from voltledger.catalog import named_queries
from voltledger.plans.loading.importing import ImportRejected, add_rows, require_unique
from voltledger.plans.loading.runs import LoadRejected, RunOptions, run_once
from voltledger.plans.loading.staging import (
    StagedLoads,
    reject_repeated_keys,
    stage_exports,
    stage_feed,
)
from voltledger.plans.reports.adhoc import run_sql
from voltledger.plans.reports.publishing import (
    ReportLimits,
    publish_reports,
    read_report,
)
from voltledger.schema import FEED_RECORDS, REGISTRATIONS
from voltledger.session import session_builder
from voltledger.sources.buckets import LOCATION, Layout
from voltledger.sources.compaction import TARGET_FILE_BYTES, compact
from voltledger.sources.landing import (
    has_landed_files,
    is_unnumbered_file,
    read_landed_records,
    stream_landed_exports,
)
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.stored_table import StoredTable
from voltledger.sources.tables import stream_feed
from voltledger.streaming import (
    activity,
    county_ranking,
    export_upsert,
    utility_alerts,
    validation,
)

_DEFAULT_TABLE_NAME = "ev.ev_registrations"

# Maps each streaming job name to its (job builder, output reader).
_STREAMS = {
    "exports": (export_upsert.upsert_exports, export_upsert.current_vehicles),
    "validate": (validation.validate_feed, validation.routing_totals),
    "weekly-activity": (activity.count_weekly_activity, activity.weekly_activity),
    "bursts": (activity.track_bursts, activity.update_bursts),
    "sightings": (activity.track_sightings, activity.silent_vehicles),
    "top-counties": (county_ranking.rank_counties, county_ranking.current_ranking),
    "utility-alerts": (
        utility_alerts.alert_on_utility_changes,
        utility_alerts.utility_alerts,
    ),
}
_APPEND_ONLY_PARTS = (
    "alerts",
    "clean",
    "ledger",
    "load_report",
    "quarantine",
    "records",
)
_STREAMS_WITH_TABLE = ("top-counties", "utility-alerts")
_log = logging.getLogger(__name__)


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _get_table(args: argparse.Namespace) -> StoredTable:
    return StoredTable(_get_spark_session(), args.table, args.table_name)


def _get_report_limits(args: argparse.Namespace) -> ReportLimits:
    return ReportLimits(args.top_counties, args.top_models, args.top_utilities)


def _print_reports(reports: Snapshot, num_rows: int) -> None:
    for name in reports.parts:
        print(f"{name}: {reports.folders(name)[0]}")
        if num_rows:
            read_report(reports, name).show(num_rows, truncate=False)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, header=True)
    else:
        df.show(args.show, truncate=False)


def _stage_loads(args: argparse.Namespace) -> StagedLoads:
    if args.exports:
        staged = stage_exports(read_landed_records(_get_spark_session(), args.exports))
    else:
        staged = stage_feed(
            _get_spark_session().read.schema(FEED_RECORDS).parquet(args.feed)
        )
    return reject_repeated_keys(staged) if args.reject_repeated_keys else staged


def _require_exports(args: argparse.Namespace) -> None:
    if args.resume and is_unnumbered_file(_get_spark_session(), args.exports):
        args.refuse(
            "--resume tells downloads apart by their numbers, so name the file like 7.json"
        )
    if not has_landed_files(_get_spark_session(), args.exports):
        raise FileNotFoundError(f"no export found at {args.exports}")


def _run(args: argparse.Namespace) -> None:
    """Run the reset, create, load and report stages, stopping at the first failure."""
    if not (args.skip_load or args.exports or args.feed):
        args.refuse("give --exports or --feed, or --skip-load")
    if not (args.skip_reports or args.reports):
        args.refuse("give --reports or --skip-reports")
    if args.exports and not args.skip_load:
        _require_exports(args)
    options = RunOptions(
        reset=args.reset,
        skip_load=args.skip_load,
        skip_reports=args.skip_reports,
        skip_rejected=args.skip_rejected,
        resume=args.resume,
        limits=_get_report_limits(args),
    )
    reports = run_once(
        _get_table(args), partial(_stage_loads, args), args.reports, options
    )
    if reports:
        _print_reports(reports, args.show)


def _import(args: argparse.Namespace) -> None:
    """Import Parquet rows with ids into the stored table, failing on duplicate ids or keys."""
    table = _get_table(args).create()
    df = _get_spark_session().read.schema(REGISTRATIONS).parquet(args.source)
    if args.add:
        add_rows(table, df)
        return
    require_unique(table, df.limit(0), df)
    if args.in_place:
        table.adopt_files(args.source)
    else:
        table.import_rows(df)


def _cluster(args: argparse.Namespace) -> None:
    """Cluster the stored table for data skipping. Later loads keep the same layout."""
    _get_table(args).arrange(Layout(args.buckets, args.by or [LOCATION]))


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files of an append-only part, such as a quarantine."""
    snapshot = Snapshot.latest(_get_spark_session(), args.location)
    compact(snapshot, args.part, max(1, args.file_mb) << 20)


def _reports(args: argparse.Namespace) -> None:
    """Save and print the six reports on the stored table."""
    _print_reports(
        publish_reports(
            _get_table(args).rows(), args.reports, _get_report_limits(args)
        ),
        args.show,
    )


def _sql(args: argparse.Namespace) -> None:
    """Run SQL against the stored table, referenced as ev_registrations or by its catalog name."""
    table = _get_table(args)
    df = table.rows()
    table.create()
    _write_or_show(run_sql(df, args.statement, args.values), args)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on an input directory, resuming from its last checkpoint."""
    if (args.job in _STREAMS_WITH_TABLE) != bool(args.table):
        args.refuse(
            f"--table goes with {' and '.join(_STREAMS_WITH_TABLE)}, which need it"
        )
    spark, (build_job, read_output) = _get_spark_session(), _STREAMS[args.job]
    source = (stream_landed_exports if args.job == "exports" else stream_feed)(
        spark, args.inbox
    )
    job = build_job(
        source, args.output, *([_get_table(args).rows()] if args.table else [])
    )

    def record_empty_files() -> None:
        if args.job == "exports":
            export_upsert.record_empty_files(spark, args.inbox, args.output)

    record_empty_files()
    if args.every is None:
        job.run_available()
        read_output(spark, args.output).show(args.show, truncate=False)
    else:
        job.run_every(args.every, meanwhile=record_empty_files)


def _show(args: argparse.Namespace) -> None:
    """Describe the latest snapshot at a location, or show one part, such as load_report."""
    snapshot = Snapshot.latest(_get_spark_session(), args.location)
    if args.part:
        _write_or_show(snapshot.read(args.part), args)
        return
    print(f"version {snapshot.version} {json.dumps(snapshot.properties)}")
    for part in snapshot.parts:
        print(f"{part}:", *snapshot.folders(part))
    print("superseded:", *snapshot.superseded())


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a data directory."""
    _write_or_show(named_queries()[args.name](_get_spark_session(), args.data), args)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _parse_count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError("expected a whole number, 0 or more")
    return int(text)


def _parse_sql_params(text: str) -> dict[str, Any] | list[Any]:
    params = json.loads(text)
    if not isinstance(params, dict | list):
        raise argparse.ArgumentTypeError("expected a JSON object or array")
    return params


def _add_table_args(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--table", metavar="DIR", required=required, help="the stored table"
    )
    help_text = f"its name in the catalog (default {_DEFAULT_TABLE_NAME})"
    parser.add_argument(
        "--table-name",
        metavar="NAMESPACE.NAME",
        default=_DEFAULT_TABLE_NAME,
        help=help_text,
    )


def _add_report_args(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--reports", metavar="DIR", required=required, help="where reports go"
    )
    limits = ReportLimits()
    for flag, default, description in (
        ("--top-counties", limits.counties, "counties"),
        ("--top-models", limits.models_per_city, "models per city"),
        ("--top-utilities", limits.utilities, "utilities"),
        ("--show", 50, "lines to print per report"),
    ):
        help_text = f"number of {description} (default {default})"
        parser.add_argument(
            flag, type=_parse_count, default=default, metavar="N", help=help_text
        )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="DIR", help="write the result to this new folder"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.add_argument(
        "--show", type=_parse_count, default=50, metavar="N", help="else print N rows"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Unknown and abbreviated flags are rejected."""
    parser = argparse.ArgumentParser(
        "voltledger", description=__doc__, allow_abbrev=False
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, allow_abbrev=False
        )
        subparser.set_defaults(action=handler, refuse=subparser.error)
        return subparser

    run_cmd = add_command("run", _run)
    _add_table_args(run_cmd)
    source = run_cmd.add_mutually_exclusive_group()
    source.add_argument(
        "--exports", metavar="PATH", help="load a JSON export, or a folder of them"
    )
    source.add_argument(
        "--feed", metavar="PATH", help="load these raw records, in Parquet"
    )
    for flag, help_text in (
        ("--reset", "discard the stored rows first"),
        ("--skip-load", "do not load"),
        ("--skip-reports", "do not report"),
        ("--skip-rejected", "leave bad files or loads out instead of failing"),
        (
            "--resume",
            "keep a ledger, and pass over the loads that earlier runs have put in it",
        ),
        ("--reject-repeated-keys", "treat a load that repeats a key as bad"),
    ):
        run_cmd.add_argument(flag, action="store_true", help=help_text)
    _add_report_args(run_cmd, required=False)

    import_cmd = add_command("import", _import)
    import_cmd.add_argument("source", metavar="PATH")
    mode = import_cmd.add_mutually_exclusive_group()
    mode.add_argument(
        "--in-place", action="store_true", help="use the files without a copy"
    )
    mode.add_argument(
        "--add", action="store_true", help="keep the stored rows, and add these"
    )
    _add_table_args(import_cmd)

    cluster_cmd = add_command("cluster", _cluster)
    help_text = "columns to sort by (default: position on the map)"
    cluster_cmd.add_argument(
        "--by", nargs="+", choices=REGISTRATIONS.names, metavar="NAME", help=help_text
    )
    help_text = (
        "least number of buckets; more make small loads cheaper (default %(default)s)"
    )
    cluster_cmd.add_argument(
        "--buckets", type=_parse_count, default=Layout.min_buckets, help=help_text
    )
    _add_table_args(cluster_cmd)

    compact_cmd = add_command("compact", _compact)
    compact_cmd.add_argument("location", metavar="DIR")
    compact_cmd.add_argument("part", choices=_APPEND_ONLY_PARTS)
    compact_cmd.add_argument(
        "--file-mb", type=_parse_count, default=TARGET_FILE_BYTES >> 20, metavar="N"
    )

    reports_cmd = add_command("reports", _reports)
    _add_table_args(reports_cmd)
    _add_report_args(reports_cmd, required=True)

    sql_cmd = add_command("sql", _sql)
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument(
        "--values",
        type=_parse_sql_params,
        metavar="JSON",
        help="for :name or ? markers",
    )
    _add_table_args(sql_cmd)
    _add_output_args(sql_cmd)

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("job", choices=_STREAMS)
    stream_cmd.add_argument(
        "--inbox", metavar="DIR", required=True, help="where new files arrive"
    )
    stream_cmd.add_argument(
        "--output", metavar="DIR", required=True, help="tables and saved progress"
    )
    stream_cmd.add_argument(
        "--every",
        type=_parse_count,
        metavar="SECONDS",
        help="keep running at this pace",
    )
    stream_cmd.add_argument(
        "--show", type=_parse_count, default=50, metavar="N", help="else print N rows"
    )
    _add_table_args(stream_cmd, required=False)

    show_cmd = add_command("show", _show)
    show_cmd.add_argument("location", metavar="DIR")
    show_cmd.add_argument("part", nargs="?")
    _add_output_args(show_cmd)

    query_cmd = add_command("query", _query)
    query_cmd.add_argument("name", choices=named_queries(), metavar="NAME")
    query_cmd.add_argument(
        "--data", metavar="DIR", required=True, help="folder with the input tables"
    )
    _add_output_args(query_cmd)

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("voltledger").setLevel(logging.INFO)
    try:
        args.action(args)
    except (LoadRejected, ImportRejected, FileNotFoundError) as exc:
        _log.error("%s", exc)
        return 1
    return 0
