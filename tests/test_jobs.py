"""Tests for batch job outputs and their behaviour on reruns, failures and rejected input."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegressionModel

from cablake.jobs import backfill, landing, processing, staging
from cablake.jobs.daily_metrics import DailyMetrics
from cablake.operators.schema_check import SchemaMismatchError
from cablake.schemas import (
    CONTRACT_SCHEMA,
    FARE_COL,
    FEATURE_AND_FARE_COLS,
    RAW_CORRECTION_SCHEMA,
    STRING,
    build_schema,
)
from cablake.sources.deliveries import read_monthly_file
from cablake.sources.monthly import IncompleteMonthError
from cablake.sources.storage import Location
from tests.builders import (
    NAN,
    make_correction,
    snapshot_files,
    make_metered_trips,
    make_raw_trip,
    staged,
    table,
    values,
    write_file,
)
from tests.stops import SimulatedJobFailure, stop_before_marker

JANUARY, FEBRUARY = MONTHS = ["2009-01", "2009-02"]
EXTRA_COLUMN_SCHEMA = build_schema(CONTRACT_SCHEMA, remark=STRING)


@pytest.fixture
def offer(spark, tmp_path_factory):
    """Factory that writes a monthly Parquet file and returns it as a delivery."""

    def make_delivery(month, rows=None, schema=CONTRACT_SCHEMA):
        path = tmp_path_factory.mktemp("incoming") / f"{month}.parquet"
        return read_monthly_file(
            spark, write_file(path, rows or make_metered_trips(month), schema), month
        )

    return make_delivery


@pytest.fixture
def correct(spark, lake):
    """Helper that merges corrections into the lake and returns the resulting fares and correction IDs."""

    def apply_corrections(*corrections):
        staging.merge_corrections(
            lake, table(spark, list(corrections), RAW_CORRECTION_SCHEMA)
        )
        return sorted(lake.corrected.read().select(FARE_COL, "correction_id").collect())

    return apply_corrections


def test_rejected_file_leaves_landed_month_unchanged(lake, offer):
    landing.land(lake, offer(JANUARY))
    before = snapshot_files(lake.root)
    with pytest.raises(SchemaMismatchError, match="remark: extra"):
        landing.land(lake, offer(JANUARY, schema=EXTRA_COLUMN_SCHEMA))
    assert snapshot_files(lake.root) == before


@pytest.mark.parametrize(
    "odd_schema", [EXTRA_COLUMN_SCHEMA, CONTRACT_SCHEMA[:-1], CONTRACT_SCHEMA[::-1]]
)
def test_delivery_is_rejected_if_any_part_file_has_schema_mismatch(
    spark, lake, tmp_path, odd_schema
):
    for name, schema in zip(
        "abc", (CONTRACT_SCHEMA, odd_schema, CONTRACT_SCHEMA), strict=True
    ):
        write_file(tmp_path / "parts" / f"{name}.parquet", [make_raw_trip()], schema)
    with pytest.raises(SchemaMismatchError):
        landing.land(lake, read_monthly_file(spark, str(tmp_path / "parts"), JANUARY))
    assert not lake.root.exists()


def test_executors_read_parquet_footers_for_many_part_files(
    spark, tmp_path, monkeypatch
):
    for i in range(70):
        schema = CONTRACT_SCHEMA[:-1] if i == 41 else CONTRACT_SCHEMA
        write_file(tmp_path / "many parts" / f"{i}.parquet", [make_raw_trip()], schema)
    monkeypatch.delattr(Location, "parquet_columns")
    diffs = landing.find_schema_differences(
        read_monthly_file(spark, str(tmp_path / "many parts"), JANUARY)
    )
    assert [diff[:2] for diff in diffs] == [("Total_Amt", "missing")]


def test_rejected_file_reports_zero_landed_rows(lake, offer):
    deliveries = [
        offer(JANUARY),
        *(offer(month, [make_raw_trip()], EXTRA_COLUMN_SCHEMA) for month in MONTHS),
    ]
    row_counts = landing.land_with_row_counts(lake, deliveries).drop("delivery")
    expected = [
        (JANUARY, 1, False, 0),
        (JANUARY, 12, True, 12),
        (FEBRUARY, 1, False, 0),
    ]
    assert sorted(row_counts.collect()) == expected


def test_corrupt_file_fails_and_leaves_landed_month_unchanged(lake, offer):
    landing.land(lake, offer(JANUARY))
    before = snapshot_files(lake.root)
    corrupt_delivery = offer(JANUARY)
    # Corrupt the data pages but leave the footer intact so the schema is still valid.
    with open(corrupt_delivery.name, "r+b") as file:
        file.write(b"PAR1" + b"\xff" * 200)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing.land(lake, corrupt_delivery)
    assert snapshot_files(lake.root) == before


def test_rejected_delivery_does_not_block_other_months(lake, offer):
    rejected = offer(JANUARY, schema=EXTRA_COLUMN_SCHEMA)
    report = backfill.run_months(lake, [rejected, offer(FEBRUARY)])
    assert list(report.refusals) == [rejected.name]
    assert report.processed == lake.raw.months() == lake.analyst.months() == [FEBRUARY]


def test_job_fails_if_upstream_job_is_incomplete(lake):
    for job in (staging.stage_months, processing.process_months):
        with pytest.raises(IncompleteMonthError):
            job(lake, [JANUARY])


def test_rerun_overwrites_all_outputs_for_target_month_only(lake, offer):
    backfill.run_months(lake, [offer(JANUARY), offer(FEBRUARY)])
    before = snapshot_files(lake.root)
    backfill.run_months(
        lake,
        [
            offer(
                JANUARY, [make_raw_trip(), make_raw_trip(), make_raw_trip(Fare_Amt=NAN)]
            )
        ],
    )

    january, february = sorted(backfill.build_inventory(lake).collect())
    assert january == (JANUARY, 3, 2, 1, 1, 4, None)
    assert february == (FEBRUARY, 12, 12, 12, 12, 24, pytest.approx(0, abs=1e-9))
    assert before & snapshot_files(lake.root) == {
        file for file in before if FEBRUARY in file[0]
    }


def test_month_without_staged_trips_produces_empty_outputs(lake, offer):
    backfill.run_months(lake, [offer(JANUARY, [make_raw_trip(Start_Lon=None)])])
    assert backfill.build_inventory(lake).collect() == [
        (JANUARY, 1, 0, 0, 0, None, None)
    ]


def test_resume_reruns_only_incomplete_or_stale_steps(lake, offer):
    deliveries = [offer(month) for month in MONTHS]
    backfill.run_months(lake, deliveries, job_bytes=1)
    expected_inventory = sorted(backfill.build_inventory(lake).collect())
    Path(lake.staging.folder(FEBRUARY).uri, "_SUCCESS").unlink()
    before = snapshot_files(lake.root)

    report = backfill.run_months(lake, deliveries, resume=True)
    assert (report.landed, report.staged, report.processed) == (
        [],
        [FEBRUARY],
        [FEBRUARY],
    )
    assert {file for file in before if JANUARY in file[0]} <= snapshot_files(lake.root)
    assert sorted(backfill.build_inventory(lake).collect()) == expected_inventory
    assert backfill.run_months(lake, deliveries, resume=True).processed == []

    staging.stage_months(lake, [JANUARY])
    report = backfill.run_months(lake, deliveries, resume=True)
    assert (report.staged, report.processed) == ([], [JANUARY])


def test_analyst_table_is_written_as_single_sorted_file(spark, lake):
    trips = staged(
        spark,
        [*make_metered_trips(JANUARY, 100), make_raw_trip(Trip_Pickup_DateTime=None)],
    )
    processing.publish_analyst_tables(lake, trips, [JANUARY])
    (file,) = Path(lake.analyst.folder(JANUARY).uri).glob("*.parquet")
    stored = pq.ParquetFile(file).read().to_pylist()
    assert [row["row_order"] for row in stored] == list(range(1, len(stored) + 1))
    assert stored[0]["pickup_date"] is None


@pytest.mark.parametrize("usable_trips", [[], [make_raw_trip()]])
def test_publish_features_returns_skipped_trip_count(spark, lake, usable_trips):
    unusable = [make_raw_trip(Fare_Amt=NAN), make_raw_trip(Trip_Dropoff_DateTime="")]
    assert (
        processing.publish_features(
            lake, staged(spark, usable_trips + unusable), [JANUARY]
        )
        == 2
    )
    vectors = [
        vector.toArray().tolist() for vector in values(lake.features.read(), "features")
    ]
    assert vectors == [pytest.approx([2.5, 12.5, 2.8208], abs=1e-4)] * len(usable_trips)


def test_stored_model_and_mllib_export_recover_true_coefficients(lake, offer):
    backfill.run_months(lake, [offer(JANUARY)])
    exported = LinearRegressionModel.load(processing.model_folder(lake, JANUARY).uri)
    expected = pytest.approx([3, 2, 0.25, 0], abs=1e-8)
    assert [exported.intercept, *exported.coefficients] == expected
    assert list(lake.models.read().first()[2:6]) == expected


def test_rerun_replaces_or_removes_saved_model(lake, offer):
    backfill.run_months(
        lake, [offer(JANUARY), offer(FEBRUARY, make_metered_trips(FEBRUARY, 2))]
    )
    assert processing.load_model(lake, FEBRUARY) is None

    backfill.run_months(lake, [offer(JANUARY, make_metered_trips(JANUARY, per_mile=5))])
    predictions = processing.load_model(lake, JANUARY).transform(
        lake.features.read([JANUARY])
    )
    assert values(predictions, "prediction") == pytest.approx(
        values(predictions, FARE_COL)
    )

    backfill.run_months(
        lake, [offer(JANUARY, make_metered_trips(JANUARY, 2)), offer(FEBRUARY)]
    )
    assert processing.load_model(lake, JANUARY) is None
    assert processing.load_model(lake, FEBRUARY).coefficients[0] == pytest.approx(2)


def test_model_is_fitted_when_squared_fare_overflows(spark, lake):
    trips = staged(spark, [*make_metered_trips(JANUARY), make_raw_trip(Fare_Amt=1e200)])
    fit = processing.publish_models(lake, trips, [JANUARY])[JANUARY]
    rows = np.array(trips.select(*FEATURE_AND_FARE_COLS).collect())
    expected, *_ = np.linalg.lstsq(
        np.insert(rows[:, :3], 0, 1, axis=1), rows[:, 3] / 1e200
    )
    assert np.array(fit[1:5]) / 1e200 == pytest.approx(expected)


def test_corrections_upsert_and_void_trips_idempotently(lake, offer, correct):
    trips = [
        make_raw_trip(),
        make_raw_trip(Fare_Amt=11.0),
        make_raw_trip(vendor_name="B"),
        make_raw_trip(End_Lon=0.0),
    ]
    landing.land(lake, offer(JANUARY, trips))
    staging.stage_months(lake, [JANUARY])
    corrections = [
        make_correction(1, "2009-03-01", vendor_name=" abc ", Fare_Amt=20.0),
        make_correction(2, "2009-03-01", Fare_Amt=21.0),
        make_correction(3, "2009-02-01", Fare_Amt=22.0),
        make_correction(4, "2009-03-01", "void", vendor_name="B"),
        make_correction(5, "2009-03-01", vendor_name="C", Fare_Amt=30.0),
        make_correction(6, "2009-03-01", "VOID", End_Lon=0.0),
        make_correction(7, "2009-03-01", Start_Lat=NAN),
    ]
    assert (
        correct(*corrections) == correct(*corrections) == [(10, None), (21, 2), (30, 5)]
    )
    reasons = lake.set_aside_corrections.read().select("correction_id", "reason")
    assert sorted(reasons.collect()) == [(6, "unknown_kind"), (7, "bad_coordinates")]


def test_voided_trip_stays_deleted_after_older_upsert_and_restaging(
    lake, offer, correct
):
    landing.land(lake, offer(JANUARY, [make_raw_trip()]))
    with pytest.raises(IncompleteMonthError):
        correct(make_correction(1, "2009-03-01", "void"))
    staging.stage_months(lake, [JANUARY])
    assert correct(make_correction(1, "2009-03-01", "void")) == []
    assert correct(make_correction(2, "2009-02-01")) == []
    staging.stage_months(lake, [JANUARY])
    assert lake.staging.read().isEmpty()
    assert correct(make_correction(3, "2009-04-01")) == [(10, 3)]


@pytest.mark.parametrize(
    "is_landed", [True, False], ids=["from the raw area", "staged directly"]
)
@pytest.mark.parametrize("step", ["set_aside_corrections", "corrections", "trips"])
def test_rerun_completes_interrupted_merge(
    spark, lake, offer, correct, step, is_landed
):
    delivery = offer(
        JANUARY, [make_raw_trip(), make_raw_trip(vendor_name="B", Fare_Amt=5.0)]
    )
    if is_landed:
        landing.land(lake, delivery)
    staging.publish_staged(lake, delivery.rows, [JANUARY])
    correct(
        make_correction(1, "2009-03-01", "void"),
        make_correction(2, "2009-03-01", "note"),
    )

    older_upsert = make_correction(3, "2009-02-01")
    note = make_correction(4, "2009-03-01", "note")
    next_batch = [older_upsert, note, make_correction(5, "2009-03-01", vendor_name="C")]
    with pytest.raises(SimulatedJobFailure), stop_before_marker(
        spark, f"/staging/{step}/"
    ):
        correct(*next_batch)
    assert correct(*next_batch) == [(5, None), (10, 5)]
    assert sorted(values(lake.set_aside_corrections.read(), "correction_id")) == [2, 4]


def test_staged_month_is_unchanged_when_all_corrections_are_quarantined(
    lake, offer, correct
):
    backfill.run_months(lake, [offer(JANUARY)])
    before = snapshot_files(lake.staging.location)
    correct(make_correction(1, "2009-03-01", "note"))
    assert snapshot_files(lake.staging.location) == before


def test_daily_metrics_merge_each_month_exactly_once_after_failure(spark, lake):
    metrics = DailyMetrics(lake.daily_metrics)
    late_trips = staged(
        spark,
        [make_raw_trip(source_month=FEBRUARY, Fare_Amt=fare) for fare in (13.0, 16.0)],
    )
    metrics.merge(staged(spark, [make_raw_trip()]), [JANUARY])
    metrics.merge(late_trips, [FEBRUARY])
    Path(lake.daily_metrics.uri, "version=2", "_SUCCESS").unlink()
    assert metrics.merged_months() == [JANUARY]

    assert metrics.merge(late_trips, MONTHS) == [FEBRUARY]
    assert metrics.merge(late_trips, MONTHS) == []
    assert metrics.read().select("avg_fare", "total_trips").collect() == [(13, 3)]


def test_daily_metrics_rebuild_picks_up_reissued_month(spark, lake):
    metrics = DailyMetrics(lake.daily_metrics)
    metrics.merge(staged(spark, [make_raw_trip()]), [JANUARY])
    metrics.rebuild(
        staged(
            spark, [make_raw_trip(Fare_Amt=20.0), make_raw_trip(source_month=FEBRUARY)]
        )
    )
    assert metrics.merged_months() == [JANUARY]
    assert metrics.read().select("avg_fare", "total_trips").collect() == [(20, 1)]
