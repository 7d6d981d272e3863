"""Tests for streaming jobs, fed one file at a time and restarted from checkpoints for each file."""

import os
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array, col, concat, explode, expr, lit, sha2

from cablake.models.linear import build_monthly_models
from cablake.schemas import (
    CONTRACT_SCHEMA,
    COEFFICIENT_COLS,
    FARE_COL,
    FARE_REQUEST_SCHEMA,
    INT,
    PICKUP_COL,
    RAW_SCHEMA,
    ZONE_TRIP_SCHEMA,
    select_fields,
    build_schema,
)
from cablake.session import default_settings
from cablake.sources.tables import create_local_df, replace_table
from cablake.streaming import trips
from cablake.streaming.repeats import StreamDeduplicator
from cablake.streaming.requests import DemandWindowsStream, FareQuotesStream
from cablake.streaming.runtime import run_available_now, run_on_interval
from cablake.streaming.sinks import UpsertTable
from cablake.streaming.spells import (
    SESSION_SCHEMA,
    ZoneSessionsStream,
    find_nearby_sessions,
)
from tests.builders import (
    NAN,
    ts,
    make_correction,
    make_fare_request,
    snapshot_files,
    make_metered_trips,
    make_raw_trip,
    staged,
    values,
    write_file,
    make_zone_trip,
)
from tests.comparison import measure_sort_spill_bytes, get_physical_plan, shuffled_bytes
from tests.stops import SimulatedJobFailure, stop_before_marker


@pytest.fixture
def output(folder):
    return folder / "output"


@pytest.fixture
def feed(folder):
    """Provide a helper that writes an input file, runs the job on it and reads the output table."""
    input_dir, file_ids = folder / "inbox", count()

    def run(job, rows):
        write_file(
            Path(input_dir.uri, f"{next(file_ids)}.parquet"), rows, job.input_schema
        )
        run_available_now(job, input_dir)
        return job.read()

    return run


def delete_last_checkpoint_commit(output):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output.uri).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink()


@pytest.mark.parametrize("limit", [100, 0], ids=["small batches", "large batches"])
def test_deduplicates_across_batches_restarts_and_crashes(
    output, feed, monkeypatch, limit
):
    monkeypatch.setattr("cablake.streaming.repeats.BROADCAST_ROWS", limit)
    job = trips.StagedTripsStream(output)
    first_batch = [
        make_raw_trip(),
        make_raw_trip(),
        make_raw_trip(Tip_Amt=NAN, Fare_Amt=1.0),
    ]
    assert feed(job, first_batch).count() == 2
    delete_last_checkpoint_commit(output)

    equal_after_cleaning = [make_raw_trip(Tip_Amt=None), make_raw_trip(Tolls_Amt=None)]
    second_batch = [
        *first_batch,
        make_raw_trip(Tip_Amt=-0.0),
        make_raw_trip(source_month="2009-02"),
        *equal_after_cleaning,
    ]
    assert sorted(values(feed(job, second_batch), FARE_COL)) == [1, 10, 10, 10, 10]
    delete_last_checkpoint_commit(output)
    assert feed(job, [make_raw_trip(End_Lat=NAN)]).count() == 5


def test_file_without_month_column_requires_month_in_filename(folder, output):
    job = trips.StagedTripsStream(output)
    input_dir = folder / "inbox"
    write_file(
        Path(input_dir.uri, "trips_2009-07.parquet"), [make_raw_trip()], CONTRACT_SCHEMA
    )
    run_available_now(job, input_dir)
    write_file(Path(input_dir.uri, "trips.parquet"), [make_raw_trip()], CONTRACT_SCHEMA)
    with pytest.raises(StreamingQueryException, match="not a month"):
        run_on_interval(job, input_dir, seconds=1)
    assert values(job.read(), "source_month") == ["2009-07"]


def test_late_trips_update_and_publish_only_their_pickup_date(spark, output, feed):
    job = trips.DailyMetricsStream(output)
    bad_timestamp_trips = [
        make_raw_trip(Trip_Pickup_DateTime=pickup)
        for pickup in (None, "2036-02-07 06:28:16")
    ]
    assert values(
        feed(job, [make_raw_trip(), *bad_timestamp_trips]), "total_trips"
    ) == [1, 1, 1]
    feed(job, [make_raw_trip(), make_raw_trip(Fare_Amt=20.0)])
    delete_last_checkpoint_commit(output)

    metrics_df = (
        feed(job, bad_timestamp_trips)
        .orderBy("pickup_date")
        .select("avg_fare", "total_trips")
    )
    assert metrics_df.collect() == [(10, 1), (15, 2), (10, 1)]
    assert spark.read.parquet((output / "rows" / "batch=1").uri).count() == 1


def test_model_is_published_after_each_batch_and_counts_each_trip_once(output, feed):
    job = trips.FareModelStream(output)
    history = make_metered_trips("2009-01", 20)
    assert feed(job, history[:3]).select("training_rows", "intercept").collect() == [
        (3, None)
    ]
    feed(job, history[:10])
    delete_last_checkpoint_commit(output)
    model = feed(job, history[5:]).select("training_rows", *COEFFICIENT_COLS).first()
    assert list(model) == pytest.approx([20, 3, 2, 0.25, 0], abs=1e-8)


def test_stale_put_does_not_restore_voided_trip(output, feed):
    job = trips.CorrectionsStream(output)
    feed(
        job,
        [
            make_correction(5, "2009-03-01", "void"),
            make_correction(9, "2009-04-01", "note"),
        ],
    )
    delete_last_checkpoint_commit(output)
    stale_corrections = [
        make_correction(7, "2009-02-01", vendor_name="abc"),
        make_correction(4, "2009-03-01"),
    ]
    assert values(feed(job, stale_corrections), "correction_id") == [5]
    assert values(feed(job, [make_correction(6, "2009-03-01")]), "correction_id") == [6]


def test_late_trip_merges_adjacent_sessions(output, feed):
    job = ZoneSessionsStream(output)

    def feed_and_get_sessions(*pickups):
        sessions_df = feed(
            job,
            [make_zone_trip(pickup_at=ts(f"2010-04-15 {time}")) for time in pickups],
        )
        return sorted(
            (f"{start:%H:%M}", f"{end:%H:%M}", size)
            for _, start, end, size in sessions_df.collect()
        )

    separate_sessions = [
        ("08:00", "08:00", 1),
        ("09:00", "09:00", 1),
        ("09:30", "09:30", 1),
    ]
    assert (
        feed_and_get_sessions("08:00", "09:00", "09:30:00.000001") == separate_sessions
    )
    assert feed_and_get_sessions("08:30", "09:00") == [
        ("08:00", "09:00", 3),
        ("09:30", "09:30", 1),
    ]
    delete_last_checkpoint_commit(output)
    assert feed_and_get_sessions("07:45", "09:10") == [("07:45", "09:30", 6)]


def test_requests_count_in_four_sliding_windows_unless_late(output, feed):
    job = DemandWindowsStream(output)
    boundary_request = make_fare_request(2, received_at=ts("2009-01-15 08:05:00"))
    late_request = make_fare_request(3, received_at=ts("2009-01-15 08:05:01"))
    future_request = make_fare_request(
        4, "2036-02-07", received_at=ts("2009-01-15 07:56:00")
    )
    assert (
        values(
            feed(job, [make_fare_request(1), future_request, late_request]), "requests"
        )
        == [1] * 8
    )
    delete_last_checkpoint_commit(output)

    windows = (
        feed(job, [make_fare_request(1), boundary_request, late_request])
        .orderBy("window_start")
        .collect()
    )
    assert [window.requests for window in windows] == [2] * 4 + [1] * 4
    assert windows[0][:4] == (
        ts("2009-01-15 07:00"),
        ts("2009-01-15 08:00"),
        -6350,
        3870,
    )
    assert values(job.late_requests(), "request_id") == [3]


def test_each_request_is_quoted_once_with_latest_available_model(spark, output, feed):
    history = make_metered_trips("2009-01") + make_metered_trips("2009-02", per_mile=3)
    feed(
        FareQuotesStream(output, build_monthly_models(staged(spark, []))),
        [make_fare_request(1)] * 3,
    )
    job = FareQuotesStream(output, build_monthly_models(staged(spark, history)))
    quotes_df = feed(
        job,
        [
            make_fare_request(1),
            make_fare_request(2),
            make_fare_request(3, planned_miles=-1.0),
        ],
    )
    assert sorted(quotes_df.collect()) == [
        (1, None, "no_model", None),
        (2, "2009-02", "priced", pytest.approx(11)),
        (3, "2009-02", "invalid", None),
    ]


@pytest.mark.parametrize(
    "batch_bytes", [2**30, 1], ids=["one batch", "a batch per file"]
)
@pytest.mark.parametrize("step", [1, -1], ids=["in order", "reversed"])
def test_request_counts_are_independent_of_file_order_and_batching(
    folder, output, batch_bytes, step
):
    late_request = make_fare_request(9, "2009-01-01", received_at=ts("2009-01-02"))
    files = [
        [make_fare_request(1, "2009-01-01"), late_request],
        [make_fare_request(2, "2036-02-07")],
        [make_fare_request(3, "2009-06-01"), make_fare_request(1, "2009-01-01")],
        [make_fare_request(4, "2009-01-01"), late_request],
    ]
    job = DemandWindowsStream(output)
    input_dir = folder / "inbox"
    for i, rows in enumerate(files[::step]):
        path = write_file(
            Path(input_dir.uri, f"{i}.parquet"), rows, FARE_REQUEST_SCHEMA
        )
        os.utime(path, (1e9 + i, 1e9 + i))
    run_available_now(job, input_dir, batch_bytes)
    assert values(job.read().orderBy("window_start"), "requests") == [2] * 4 + [1] * 8
    assert values(job.late_requests(), "request_id") == [9]
    assert (output / "counts" / "rows" / "batch=3").exists() == (batch_bytes == 1)


def test_files_with_schema_mismatch_are_reported_and_quarantined_unchanged(
    spark, folder, output
):
    job = trips.StagedTripsStream(output)
    input_dir = folder / "in box"
    schema_without_fare = select_fields(
        RAW_SCHEMA, *(name for name in RAW_SCHEMA.names if name != "Fare_Amt")
    )
    write_file(Path(input_dir.uri, "right [1].parquet"), [make_raw_trip()])
    write_file(
        Path(input_dir.uri, "fareless.parquet"),
        [make_raw_trip(Tip_Amt=1.0)] * 2,
        schema_without_fare,
    )
    write_file(
        Path(input_dir.uri, "zones.parquet"), [make_zone_trip()], ZONE_TRIP_SCHEMA
    )
    Path(input_dir.uri, "broken.parquet").write_text(
        "made up for the test, and no Parquet at all"
    )
    run_available_now(job, input_dir)
    delete_last_checkpoint_commit(output)
    run_available_now(job, input_dir)

    assert values(job.read(), FARE_COL) == [10]
    rejections = job.gate.refusals().collect()
    violations = [
        (Path(row.file).stem, row.column_name, row.problem) for row in rejections
    ]
    assert len(violations) == len(set(violations))
    assert {("fareless", "Fare_Amt", "missing"), ("zones", "pickup_at", "extra")} < set(
        violations
    )
    assert ("broken", "*", "unreadable") in violations
    for source_path, quarantine_path in {row[:2] for row in rejections if row.kept_at}:
        assert (
            spark.read.parquet(quarantine_path).toArrow()
            == spark.read.parquet(source_path).toArrow()
        )


def test_batch_reads_only_fingerprint_partitions_for_its_days(output, feed):
    job = trips.StagedTripsStream(output)
    times = ("2009-01-15 09:00:00", "2009-01-16 09:00:00", None)
    feed(job, [make_raw_trip(Trip_Pickup_DateTime=time) for time in times])
    other_day_files = [
        f
        for f in Path(output.uri).rglob("day=*/*.parquet")
        if "01-15" not in f.parent.name
    ]
    assert len(other_day_files) == 2
    for file in other_day_files:
        file.write_text("corrupted on purpose, so that reading it would fail")
    assert (
        feed(
            job, [make_raw_trip(), make_raw_trip(Trip_Pickup_DateTime=times[0])]
        ).count()
        == 4
    )


def test_fingerprints_are_compacted_into_fewer_directories(spark, output):
    deduplicator = StreamDeduplicator(output, col("number") % 2, fan_in=2)
    emitted = []
    for batch_id in (0, 1, 2, 3, 3, 4):
        if batch_id == 4:
            for file in Path(output.uri).rglob("batches=*to[012]/*/*.parquet"):
                file.write_text("corrupted on purpose, so that reading it would fail")
        batch_df = create_local_df(
            spark, [(n,) for n in range(batch_id + 1)] * 500, "number int"
        )
        deduplicator.add(
            batch_df, batch_id, lambda new_df: emitted.append(values(new_df, "number"))
        )
    assert emitted == [[0], [1], [2], [3], [3], [4]]


@pytest.mark.parametrize("limit", [10_000, 0], ids=["small batches", "large batches"])
def test_deduplicates_without_shuffling_or_storing_full_rows(
    spark, folder, output, monkeypatch, limit
):
    monkeypatch.setattr("cablake.streaming.repeats.BROADCAST_ROWS", limit)
    number = col("id") % 2_500
    payload = concat(*(sha2((number * 8 + n).cast("string"), 512) for n in range(8)))
    wide_df = spark.range(0, 4_000, 1, 3).select(
        number.alias("number"), payload.alias("note")
    )
    source_df = replace_table(folder / "wide rows", wide_df)
    deduplicator = StreamDeduplicator(output, col("number") % 2)
    emitted = []

    def add_batches():
        for batch_id, batch_df in enumerate(
            [source_df.filter("number % 3 = 0"), source_df]
        ):
            deduplicator.add(
                batch_df,
                batch_id,
                lambda new_df: emitted.append(sorted(values(new_df, "number"))),
            )

    assert (
        shuffled_bytes(spark, add_batches) + output.size()
        < (folder / "wide rows").size() / 8
    )
    assert emitted == [list(range(0, 2_500, 3)), [n for n in range(2_500) if n % 3]]


def test_multi_month_batch_is_staged_without_spilling(spark, output, feed):
    job = trips.StagedTripsStream(output)
    rows = [
        make_raw_trip(source_month=f"2009-0{n % 3 + 1}", Fare_Amt=float(n))
        for n in range(600)
    ]
    assert measure_sort_spill_bytes(spark, lambda: feed(job, rows), rows=100) == 0
    stored_rows = job.read().select(FARE_COL, "source_month").collect()
    assert sorted(stored_rows) == [(n, f"2009-0{n % 3 + 1}") for n in range(600)]


def test_late_rows_in_large_batch_do_not_shuffle_entire_day_partition(
    spark, output, monkeypatch
):
    monkeypatch.setattr("cablake.streaming.repeats.BROADCAST_ROWS", 10)
    deduplicator = StreamDeduplicator(output, expr("id div 20000"))
    emitted = []
    deduplicator.add(spark.range(1, 20_005), 0, lambda new_df: None)
    batch_df = spark.range(3).union(spark.range(20_000, 20_050))

    def add_batch():
        deduplicator.add(
            batch_df, 1, lambda new_df: emitted.extend(values(new_df, "id"))
        )

    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert shuffled_bytes(spark, add_batch) < output.size() / 8
    assert sorted(emitted) == [0, *range(20_005, 20_050)]


@pytest.mark.parametrize("limit", [100, 0], ids=["broadcast marks", "shuffled marks"])
def test_deduplication_of_file_sources_matches_distinct(
    spark, folder, output, monkeypatch, limit
):
    monkeypatch.setattr("cablake.streaming.repeats.BROADCAST_MARKS", limit)
    edge_cases = [
        (-0.0, -0.0),
        (0.0, 0.0),
        (NAN, None),
        (None, NAN),
        (None, None),
        (0.1, 0.1),
    ] * 2
    source_df = replace_table(
        folder / "odd", create_local_df(spark, edge_cases, "a float, b double")
    )
    duplicate_paths_df = spark.read.parquet(*[(folder / "odd").uri] * 2)
    exploded_df = source_df.withColumn("n", explode(array(lit(1), lit(1), lit(2))))

    def get_dtypes_and_rows(df):
        return df.dtypes, sorted(map(repr, df.collect()))

    for batch_df in (source_df, duplicate_paths_df, exploded_df):
        emitted = []
        StreamDeduplicator(output, lit(None)).add(batch_df, 0, emitted.append)
        assert get_dtypes_and_rows(*emitted) == get_dtypes_and_rows(batch_df.distinct())


def test_finds_only_sessions_within_gap_of_new_session(spark):
    def make_sessions_df(*spans):
        rows = [
            (zone, ts(f"2010-04-{start}"), ts(f"2010-04-{end}"), 1)
            for zone, start, end in spans
        ]
        return create_local_df(spark, rows, SESSION_SCHEMA)

    new_sessions_df = make_sessions_df(
        (1, "15 00:10", "15 00:10"), (1, "25 12:00", "25 12:00")
    )
    nearby_spans = [(1, "14 20:00", "14 23:40"), (1, "22 00:00", "28 00:00")]
    unrelated_spans = [
        (1, "15 00:41", "15 02:00"),
        (1, "20 12:00", "20 13:00"),
        (2, "15 00:10", "15 00:10"),
    ]
    nearby_df = find_nearby_sessions(
        make_sessions_df(*nearby_spans, *unrelated_spans),
        new_sessions_df,
        timedelta(minutes=30),
    )
    assert set(nearby_df.collect()) == set(make_sessions_df(*nearby_spans).collect())


@pytest.mark.parametrize(("max_ranges", "pushed"), [(3, 3), (2, 1)])
def test_outlier_timestamps_do_not_widen_session_scan(
    spark, tmp_path, monkeypatch, max_ranges, pushed
):
    def make_sessions_df(years):
        times = [ts(f"{year}-04-15 12:00") for year in years]
        return create_local_df(
            spark, [(1, time, time, 1) for time in times], SESSION_SCHEMA
        )

    monkeypatch.setattr("cablake.streaming.spells.MAX_RANGES", max_ranges)
    make_sessions_df(range(2000, 2040)).write.parquet(path := str(tmp_path / "spells"))
    new_sessions_df = make_sessions_df([2001, 2010, 2036])
    nearby_df = find_nearby_sessions(
        spark.read.parquet(path), new_sessions_df, timedelta(minutes=30)
    )
    assert (
        get_physical_plan(nearby_df).count("GreaterThanOrEqual(last_pickup") == pushed
    )
    assert set(nearby_df.collect()) == set(new_sessions_df.collect())


def test_compaction_sorts_files_and_tolerates_failure_and_batch_replay(
    spark, output, feed
):
    job = trips.StagedTripsStream(output)
    history = [
        *make_metered_trips("2009-01", 29),
        make_raw_trip(Trip_Pickup_DateTime=None),
    ]
    feed(job, history[::2] + make_metered_trips("2009-02", 3))
    stored_rows = set(feed(job, history).collect())
    with pytest.raises(SimulatedJobFailure), stop_before_marker(spark, "2009-01"):
        job.compact(file_rows=10)
    assert sorted(job.read().collect(), key=str) == sorted(stored_rows, key=str)

    assert job.compact(file_rows=10) == []
    files = sorted(Path(output.uri, "trips", "source_month=2009-01").rglob("*.parquet"))
    pickups = [
        time
        for file in files
        for time in pq.ParquetFile(file).read()[PICKUP_COL].to_pylist()
    ]
    assert len(files) == 3
    assert pickups == [None, *sorted(pickups[1:])]

    compacted_files = snapshot_files(output / "trips")
    delete_last_checkpoint_commit(output)
    assert sorted(feed(job, history).collect(), key=str) == sorted(stored_rows, key=str)
    job.compact(file_rows=10)
    assert snapshot_files(output / "trips") == compacted_files


def test_compaction_lists_but_does_not_delete_files_from_another_run(output, feed):
    feed(trips.StagedTripsStream(output), [make_raw_trip()])
    restarted_job = trips.StagedTripsStream(output)
    (superseded_path,) = restarted_job.compact()
    assert superseded_path.exists()
    assert restarted_job.read().count() == 1


def test_upsert_table_skips_batches_before_latest_snapshot(spark, output):
    table = UpsertTable(
        output, build_schema(key=INT, value=INT), ["key"], snapshot_every=2
    )
    batches = [
        [(1, 10, False), (2, 20, False), (None, 0, False)],
        [(1, 11, False), (2, 20, True)],
        [(3, 30, False), (None, 1, False)],
        [(2, 21, False), (3, 30, True)],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        changes_df = create_local_df(
            spark, batches[batch_id], "key int, value int, withdrawn boolean"
        )
        table.upsert(changes_df, batch_id)
    assert dict(table.read(before_batch=2).collect()) == {None: 0, 1: 11}
    assert dict(table.read().collect()) == {None: 1, 1: 11, 2: 21}
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }
