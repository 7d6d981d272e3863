"""End-to-end CLI tests, from incoming files to published tables."""

import shutil
from pathlib import Path

import pytest

from cablake.cli import main
from cablake.jobs.daily_metrics import DailyMetrics
from cablake.jobs.reports import REPORTS
from cablake.jobs.warehouse import Warehouse
from cablake.schemas import (
    CONTRACT_SCHEMA,
    FARE_REQUEST_SCHEMA,
    MONTH_COL,
    RAW_CORRECTION_SCHEMA,
)
from cablake.session import get_shuffle_partitions
from cablake.sources.lake import Lake
from tests.builders import (
    make_correction,
    make_fare_request,
    make_metered_trips,
    make_raw_trip,
    values,
    write_file,
)
from tests.comparison import run_sql

MONTHS = ["2008-12", "2009-01"]


def run_cli(lake: Lake, *args: str) -> None:
    main([*args, "--root", lake.root.uri])


def write_incoming_file(
    lake: Lake, month: str, rows: list[dict], schema=CONTRACT_SCHEMA
) -> None:
    write_file(Path(lake.incoming.uri, f"{month}.parquet"), rows, schema)


@pytest.fixture(scope="module")
def loaded_lake(spark, odd_tables, tmp_path_factory):
    """Load two months of edge-case data into a lake whose path contains a space."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("loaded") / "the lake"))
    shutil.copytree(odd_tables, lake.incoming.uri)
    trips = run_sql("SELECT * FROM cab_trips", odd_tables).to_pylist()
    for month in MONTHS:
        write_incoming_file(
            lake, month, [trip for trip in trips if trip[MONTH_COL] == month]
        )
    run_cli(lake, "run", "--month", *MONTHS)
    run_cli(lake, "sketch-routes", "--month", *MONTHS)
    return lake


def test_monthly_pipeline_runs_as_individual_commands(spark, lake, tmp_path, capsys):
    write_incoming_file(
        lake,
        "2009-01",
        [*make_metered_trips("2009-01"), make_raw_trip(), make_raw_trip(End_Lat=91.0)],
    )
    for command in ("check", "land", "stage", "quarantine", "history"):
        run_cli(lake, command, "--month", "2009-01")
    assert (lake.staging.read().count(), lake.quarantine.read().count()) == (13, 1)
    assert lake.history.read().count() == 14

    void_corrections = [make_correction(1, "2009-02-01", "void")]
    run_cli(
        lake,
        "correct",
        "--corrections",
        write_file(tmp_path / "c", void_corrections, RAW_CORRECTION_SCHEMA),
    )
    for command in ("process", "merge-daily", "warehouse", "locate-model"):
        run_cli(lake, command, "--month", "2009-01")
    assert Path(capsys.readouterr().out.strip(), "metadata").exists()
    with pytest.raises(SystemExit, match="2009-02 has no fare model"):
        run_cli(lake, "locate-model", "--month", "2009-02")
    assert Warehouse(lake.warehouse).read().count() == 12
    run_cli(lake, "rebuild-daily")
    assert sum(values(DailyMetrics(lake.daily_metrics).read(), "total_trips")) == 12

    requests_path = write_file(
        tmp_path / "r", [make_fare_request(1, "2009-06-01")], FARE_REQUEST_SCHEMA
    )
    run_cli(lake, "quote", "--requests", requests_path)
    assert values(spark.read.parquet(lake.fare_quotes.uri), "predicted_fare") == [
        pytest.approx(9)
    ]

    run_cli(lake, "inventory")
    assert "|2009-01|14|12|12|12|24|" in capsys.readouterr().out.replace(" ", "")


def test_schema_mismatch_fails_command_without_blocking_other_months(lake):
    write_incoming_file(lake, "2008-12", [make_raw_trip()], CONTRACT_SCHEMA[1:])
    write_incoming_file(lake, "2009-01", [make_raw_trip()])
    with pytest.raises(SystemExit, match="2008-12.parquet: vendor_name: missing"):
        run_cli(lake, "check", "--month", *MONTHS)
    with pytest.raises(ExceptionGroup, match="refused .*2008-12"):
        run_cli(lake, "land", "--month", *MONTHS)
    assert lake.raw.months() == ["2009-01"]


@pytest.mark.parametrize(
    "arguments", [["2009-13"], [*MONTHS, "--source", "one-file.parquet"]]
)
def test_exits_on_invalid_arguments(lake, arguments):
    with pytest.raises(SystemExit):
        run_cli(lake, "land", "--month", *arguments)


@pytest.mark.parametrize("name", REPORTS)
def test_publishes_each_report_from_loaded_months(spark, loaded_lake, name):
    run_cli(loaded_lake, "report", name)
    assert not spark.read.parquet((loaded_lake.reports / name).uri).isEmpty()


def test_wide_report_sets_shuffle_partitions_from_its_input_size(
    spark, loaded_lake, monkeypatch
):
    partition_counts = []
    report = REPORTS["overcharges"]
    monkeypatch.setattr("cablake.session.PARQUET_BYTES_PER_PARTITION", 100)
    monkeypatch.setattr(
        report,
        "_plan",
        lambda _: partition_counts.append(get_shuffle_partitions(spark)),
    )
    monkeypatch.setattr("cablake.jobs.reports.replace_table", lambda *_: None)
    run_cli(loaded_lake, "report", "overcharges")
    assert partition_counts == [
        (loaded_lake.incoming / "zone_trips.parquet").size() // 100
    ]


def test_compact_prints_replaced_partition_paths(lake, tmp_path, capsys):
    write_file(tmp_path / "inbox" / "first.parquet", [make_raw_trip()])
    run_cli(lake, "stream", "staged-trips", "--inbox", str(tmp_path / "inbox"))
    run_cli(lake, "compact")
    assert capsys.readouterr().out.endswith("source_month=2009-01/part=batch-0\n")


def test_stream_processes_available_input_files(spark, loaded_lake, tmp_path):
    write_file(tmp_path / "first.parquet", [make_fare_request(1)], FARE_REQUEST_SCHEMA)
    run_cli(loaded_lake, "stream", "fare-quotes", "--inbox", str(tmp_path))
    quotes_df = spark.read.parquet((loaded_lake.streams / "fare-quotes" / "rows").uri)
    assert values(quotes_df, "model_month") == ["2009-01"]


def test_query_writes_result_and_fails_if_output_exists(spark, odd_tables, tmp_path):
    args = [
        "query",
        "yearly_metrics",
        "--tables",
        odd_tables,
        "--output",
        f"{tmp_path}/out",
    ]
    main(args)
    assert 2009 in values(spark.read.parquet(args[-1]), "pickup_year")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)
