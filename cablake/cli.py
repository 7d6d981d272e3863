"""Command-line interface: ``python -m cablake <command> --root <storage root> ...``."""

import argparse
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import SparkSession

from cablake.jobs import backfill, landing, processing, staging
from cablake.jobs.daily_metrics import DailyMetrics
from cablake.jobs.reports import REPORTS, publish_report
from cablake.jobs.warehouse import Warehouse
from cablake.queries.catalog import QUERIES
from cablake.session import get_session, sized_shuffle_partitions
from cablake.sources.deliveries import Delivery, read_monthly_file
from cablake.sources.lake import Lake
from cablake.sources.monthly import valid_month
from cablake.sources.storage import Location
from cablake.streaming import runtime
from cablake.streaming.requests import DemandWindowsStream, FareQuotesStream
from cablake.streaming.spells import ZoneSessionsStream
from cablake.streaming.trips import (
    CorrectionsStream,
    DailyMetricsStream,
    FareModelStream,
    StagedTripsStream,
)

STREAMS = {
    "staged-trips": StagedTripsStream,
    "daily-metrics": DailyMetricsStream,
    "fare-model": FareModelStream,
    "corrections": CorrectionsStream,
    "busy-spells": ZoneSessionsStream,
    "demand-windows": DemandWindowsStream,
    "fare-quotes": FareQuotesStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cablake").setLevel(logging.INFO)
    args.handler(args)


def _check_schema(args: argparse.Namespace) -> None:
    """Validate monthly files against the expected schema without writing anything."""
    errors = [
        f"{delivery.name}: {difference}"
        for delivery in _get_deliveries(_get_lake(args), args)
        for difference in landing.find_schema_differences(delivery)
    ]
    if errors:
        raise SystemExit("\n".join(errors))


def _land(args: argparse.Namespace) -> None:
    """Ingest monthly files into the raw layer if they match the expected schema."""
    lake = _get_lake(args)
    landing.raise_schema_errors(landing.land_each(lake, _get_deliveries(lake, args)))


def _stage(args: argparse.Namespace) -> None:
    """Clean landed months and write them to the staging layer."""
    staging.stage_months(_get_lake(args), args.month)


def _quarantine_rows(args: argparse.Namespace) -> None:
    """Quarantine the rows that staging drops for invalid coordinates."""
    lake = _get_lake(args)
    staging.quarantine_months(lake, lake.raw.read(args.month), args.month)


def _merge_corrections(args: argparse.Namespace) -> None:
    """Merge vendor corrections into the staging layer."""
    lake = _get_lake(args)
    staging.merge_corrections(lake, lake.spark.read.parquet(args.corrections))


def _process(args: argparse.Namespace) -> None:
    """Build the feature table, fare model and analyst table for staged months."""
    processing.process_months(_get_lake(args), args.month)


def _print_model_paths(args: argparse.Namespace) -> None:
    """Print the paths of the MLlib fare models for processed months."""
    lake = _get_lake(args)
    for month in args.month:
        if processing.load_model(lake, month) is None:
            raise SystemExit(f"{month} has no fare model")
        print(processing.model_folder(lake, month).uri)


def _load_warehouse(args: argparse.Namespace) -> None:
    """Load staged months into the warehouse fact and dimension tables."""
    lake = _get_lake(args)
    Warehouse(lake.warehouse).load(lake.staging.read(args.month), args.month)


def _run(args: argparse.Namespace) -> None:
    """Land, stage and process months."""
    lake = _get_lake(args)
    report = backfill.run_months(lake, _get_deliveries(lake, args), args.resume)
    landing.raise_schema_errors(report.refusals)


def _show_inventory(args: argparse.Namespace) -> None:
    """Show monthly row counts and summary metrics for each layer."""
    lake = _get_lake(args)
    backfill.build_inventory(lake).orderBy("source_month").show(len(lake.raw.months()))


def _merge_daily(args: argparse.Namespace) -> None:
    """Merge staged months into the daily metrics table that spans all months."""
    lake = _get_lake(args)
    DailyMetrics(lake.daily_metrics).merge(lake.staging.read(args.month), args.month)


def _rebuild_daily(args: argparse.Namespace) -> None:
    """Rebuild the daily metrics table to reflect reissued or corrected months."""
    lake = _get_lake(args)
    table = DailyMetrics(lake.daily_metrics)
    table.rebuild(lake.staging.read(table.merged_months()))


def _publish_route_sketches(args: argparse.Namespace) -> None:
    """Write the sketches used to estimate distinct route counts."""
    lake = _get_lake(args)
    processing.publish_route_sketches(lake, lake.staging.read(args.month), args.month)


def _publish_history(args: argparse.Namespace) -> None:
    """Load monthly files with any supported schema into the trip history."""
    lake = _get_lake(args)
    processing.publish_history(lake, _get_deliveries(lake, args))


def _publish_fare_quotes(args: argparse.Namespace) -> None:
    """Price historical fare requests with the saved monthly models."""
    lake = _get_lake(args)
    processing.publish_fare_quotes(lake, lake.spark.read.parquet(args.requests))


def _run_report(args: argparse.Namespace) -> None:
    """Compute a report over the lake's stored months."""
    publish_report(_get_lake(args), args.name)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on a directory of incoming Parquet files."""
    lake = _get_lake(args)
    stream_cls = STREAMS[args.name]
    location = lake.streams / args.name
    input_dir = Location(lake.spark, args.inbox)
    job = (
        stream_cls(location, lake.models.read())
        if stream_cls is FareQuotesStream
        else stream_cls(location)
    )
    if args.every:
        runtime.run_on_interval(job, input_dir, args.every)
    else:
        runtime.run_available_now(job, input_dir)


def _compact(args: argparse.Namespace) -> None:
    """Compact the staging stream's output files and print the obsolete directories."""
    for folder in StagedTripsStream(_get_lake(args).streams / "staged-trips").compact():
        print(folder.uri)


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables."""
    spark = _get_session(args)
    tables = Location(spark, args.tables).matching("*.parquet")
    with sized_shuffle_partitions(
        spark, max((table.size() for table in tables), default=0)
    ):
        result = QUERIES[args.name](spark, args.tables)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def _get_session(args: argparse.Namespace) -> SparkSession:
    return get_session(settings=dict(args.conf))


def _get_lake(args: argparse.Namespace) -> Lake:
    return Lake(_get_session(args), args.root)


def _get_deliveries(lake: Lake, args: argparse.Namespace) -> list[Delivery]:
    pattern = args.source or (lake.incoming / "{month}.parquet").uri
    if len(args.month) > 1 and "{month}" not in pattern:
        raise SystemExit("--source needs {month} in it to tell several months apart")
    return [
        read_monthly_file(lake.spark, pattern.replace("{month}", m), m)
        for m in args.month
    ]


def _build_choice_parser(choices: Collection[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "name", choices=choices, metavar="name", help="one of: %(choices)s"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    root, months, source = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    root.add_argument("--root", required=True, help="storage root of the lake")
    months.add_argument(
        "--month", required=True, nargs="+", type=valid_month, metavar="yyyy-MM"
    )
    source.add_argument(
        "--source", help="a month's file; default <root>/incoming/{month}.parquet"
    )

    parser = argparse.ArgumentParser(
        prog="cablake", description="Cab trip analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("check", _check_schema, root, months, source)
    add_command("land", _land, root, months, source)
    add_command("stage", _stage, root, months)
    add_command("process", _process, root, months)

    run = add_command("run", _run, root, months, source)
    run.add_argument(
        "--resume", action="store_true", help="skip jobs whose output is up to date"
    )

    add_command("inventory", _show_inventory, root)
    add_command("quarantine", _quarantine_rows, root, months)
    add_command("correct", _merge_corrections, root).add_argument(
        "--corrections", required=True, metavar="PATH"
    )
    add_command("merge-daily", _merge_daily, root, months)
    add_command("rebuild-daily", _rebuild_daily, root)
    add_command("sketch-routes", _publish_route_sketches, root, months)
    add_command("history", _publish_history, root, months, source)
    add_command("locate-model", _print_model_paths, root, months)
    add_command("warehouse", _load_warehouse, root, months)
    add_command("compact", _compact, root)
    add_command("quote", _publish_fare_quotes, root).add_argument(
        "--requests", required=True, metavar="PATH"
    )
    add_command("report", _run_report, root, _build_choice_parser(REPORTS))

    stream = add_command("stream", _run_stream, root, _build_choice_parser(STREAMS))
    stream.add_argument(
        "--inbox", required=True, help="folder that the files arrive in"
    )
    stream.add_argument(
        "--every", type=int, help="seconds between looks; default: catch up, stop"
    )

    query = add_command("query", _run_query, _build_choice_parser(QUERIES))
    query.add_argument(
        "--tables", required=True, help="folder of <table>.parquet inputs"
    )
    query.add_argument(
        "--output", help="new folder for the result; default: show the first rows"
    )
    return parser
