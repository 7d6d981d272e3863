"""Tests for month-partitioned tables, scratch storage and Spark session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from cablake.schemas import MONTH_COL
from cablake.session import (
    default_settings,
    run_concurrently,
    get_shuffle_partitions,
    sized_shuffle_partitions,
)
from cablake.sources.monthly import IncompleteMonthError, valid_month
from cablake.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    IterationCheckpointer,
    materialize,
    create_scratch_dir,
)
from cablake.sources.storage import Location, OwnedDirectories
from tests.builders import snapshot_files, make_raw_trip, table, values, write_file
from tests.comparison import get_physical_plan

MONTHS = ["2009-01", "2009-02"]


@pytest.fixture
def raw(spark, lake):
    """Raw table with two monthly partitions of one row each."""
    lake.raw.replace(
        table(spark, [make_raw_trip(source_month=month) for month in MONTHS]), MONTHS
    )
    return lake.raw


@pytest.mark.parametrize("text", ["2009-13", "2009-1", "2009-01/..", "", "2009-01\n"])
def test_invalid_month_strings_are_rejected(text):
    with pytest.raises(ValueError, match="yyyy-MM"):
        valid_month(text)


def test_replacing_month_leaves_other_partitions_unchanged(spark, raw):
    february_files = snapshot_files(raw.folder("2009-02"))
    df = table(
        spark, [make_raw_trip(source_month=month, Fare_Amt=99.0) for month in MONTHS]
    )
    raw.replace(df, ["2009-01"])
    assert values(raw.read().orderBy(MONTH_COL), "Fare_Amt") == [99, 10]
    assert snapshot_files(raw.folder("2009-02")) == february_files


def test_replacing_month_with_no_rows_commits_empty_partition(spark, raw):
    raw.replace(table(spark, []), ["2009-01", "2009-03"])
    assert raw.months() == [*MONTHS, "2009-03"]
    assert values(raw.read(), MONTH_COL) == ["2009-02"]
    assert raw.read(["2009-03"]).collect() == []


def test_failed_write_leaves_no_partial_output(spark, raw):
    before = snapshot_files(raw.location)
    df = table(spark, [make_raw_trip(Fare_Amt=fare) for fare in range(20)]).repartition(
        4
    )
    fare = when(col("Fare_Amt") == 13, raise_error("unreadable")).otherwise(1.0)
    with pytest.raises(Exception, match="unreadable"):
        raw.replace(df.withColumn("Fare_Amt", fare).coalesce(1), MONTHS)
    assert snapshot_files(raw.location) == before


def test_incomplete_month_is_never_read(raw):
    write_file(Path(raw.folder("2009-03").uri, "part.parquet"), [make_raw_trip()])
    assert sorted(values(raw.read(), MONTH_COL)) == MONTHS
    with pytest.raises(IncompleteMonthError, match="2009-03"):
        raw.read(["2009-01", "2009-03"])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized = materialize(spark.range(5))
    assert sorted(values(materialized, "id")) == list(range(5))
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONF) in path
        for path in materialized.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "table"
        )


def test_make_temporary_folder_rejects_existing_dir(folder):
    (folder / "taken").make_folder()
    with pytest.raises(FileExistsError):
        folder.make_temporary_folder("taken")


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(
    ("size", "partitions"), [(0, 8), (2**40, 16_384), (100 * 2**40, 100_000)]
)
def test_shuffle_partitions_scale_with_input_size(spark, size, partitions):
    with sized_shuffle_partitions(spark, size):
        assert f"L, {partitions})" in get_physical_plan(
            spark.range(9).groupBy(col("id") * 2).count()
        )
    assert get_shuffle_partitions(spark) == 8


def test_run_concurrently_raises_after_other_steps_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer(spark)
    first = checkpointer.store(spark.range(3))
    second = checkpointer.store(first.selectExpr("id + 1 AS id"))
    assert sorted(second.collect()) == [(1,), (2,), (3,)]
    assert not any(Location(spark, file).exists() for file in first.inputFiles())


def test_writer_cannot_remove_preexisting_dir(folder):
    owned_dirs = OwnedDirectories()
    assert not owned_dirs.remove(owned_dirs.claim(folder))
    assert folder.exists()
