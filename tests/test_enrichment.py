"""Tests for derived columns and the analyst metrics computed from them."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from cablake.operators import enrichment
from cablake.plans import analyst
from cablake.schemas import COORDINATE_COLS, DROPOFF_COL, PICKUP_COL
from cablake.sources.tables import create_local_df
from tests.builders import NAN, ts, values

COORDINATE_SCHEMA = ", ".join(f"{name} double" for name in COORDINATE_COLS)


def test_duration_uses_wall_clock_minutes_across_dst_transition(spark):
    times = [
        (ts("2009-01-01 12:00:00"), ts("2009-01-01 12:01:30")),
        (ts("1969-12-31 23:59:59.9"), ts("1970-01-01 00:00:59.1")),
        (ts("9999-12-31 23:57:59"), ts("9999-12-31 23:59:59")),
        (ts("2009-03-08 01:50:00"), ts("2009-03-08 03:10:00")),
        (ts("2009-01-01 12:00:00"), ts("2009-01-01 11:00:00")),
        (None, ts("2009-01-01 11:00:00")),
    ]
    trips_df = create_local_df(
        spark, times, f"{PICKUP_COL} timestamp_ntz, {DROPOFF_COL} timestamp_ntz"
    )
    assert values(enrichment.with_duration(trips_df), "trip_duration") == [
        1.5,
        1,
        2,
        80,
        -60,
        None,
    ]


def test_great_circle_distances(spark):
    coordinates = [
        (-74.0060, 40.7128, -118.2437, 34.0522),
        (179.5, 0.0, -179.5, 0.0),
        (1.0, 2.0, 1.0, 2.0),
        (None, 2.0, 1.0, 2.0),
    ]
    distances_df = enrichment.with_great_circle(
        create_local_df(spark, coordinates, COORDINATE_SCHEMA)
    )
    *distances, null_distance = values(distances_df, "haversine_distance")
    assert distances == pytest.approx(
        [3935.746254609722, 6371 * math.pi / 180, 0], rel=1e-12
    )
    assert null_distance is None


def test_antipodal_distance_is_half_circumference_and_never_nan(spark):
    lat = col("id") / 111
    antipodes_df = (
        spark.range(9990)
        .select(lit(-63.5), lat, lit(116.5), -lat)
        .toDF(*COORDINATE_COLS)
    )
    distances = set(
        values(enrichment.with_great_circle(antipodes_df), "haversine_distance")
    )
    assert all(distance == pytest.approx(6371 * math.pi) for distance in distances)


def test_maps_each_hour_to_expected_time_bin(spark):
    times = [(ts(f"2009-03-08 {hour:02}:59:59"),) for hour in range(24)] + [(None,)]
    binned_df = enrichment.with_time_bin(
        create_local_df(spark, times, f"{PICKUP_COL} timestamp_ntz")
    )
    expected = (
        ["night"] * 5
        + ["morning"] * 7
        + ["afternoon"] * 6
        + ["evening"] * 5
        + ["night"] * 2
    )
    assert values(binned_df, "time_bin") == expected


def test_derives_date_and_time_bin_from_common_string_formats(spark):
    day = date(2009, 1, 5)
    expected = {
        "2009-01-05 08:30:00": (day, "morning"),
        "  2009-01-05T17:59:59.9999999999 ": (day, "afternoon"),
        "2009-01-05": (day, "night"),
        **dict.fromkeys(
            [
                None,
                "01/05/2009 08:30",
                "2009-01-05 08:30",
                "2009-01-05 25:00:00",
                "\t2009-01-05",
            ],
            (None, "night"),
        ),
    }
    df = create_local_df(spark, [(text,) for text in expected], f"{PICKUP_COL} string")
    enriched_df = enrichment.with_time_bin(enrichment.with_pickup_date(df))
    assert enriched_df.drop(PICKUP_COL).collect() == list(expected.values())


def test_drop_coordinates_is_case_insensitive(spark):
    trips_df = create_local_df(
        spark, [], "Start_Lon double, start_lat double, fare_amt double"
    )
    assert enrichment.drop_coordinates(trips_df).columns == ["fare_amt"]


def test_daily_metrics_skip_nulls_and_propagate_nan(spark):
    day = date(2009, 1, 5)
    trips_df = create_local_df(
        spark,
        [
            (day, "morning", 5.0, 5, 7.0),
            (day, "morning", 6.0, 6, 8.0),
            (day, "morning", None, None, None),
            (None, "night", 3.0, None, 1.0),
            (None, "night", NAN, None, 2.0),
        ],
        "pickup_date date, time_bin string, fare_amt double, passenger_count int, "
        "haversine_distance double",
    )
    null_date_row, morning_row = analyst.sort_for_report(
        analyst.compute_daily_metrics(trips_df)
    ).collect()
    assert morning_row == (day, "morning", 5.5, 11, 3, 7.5)
    assert null_date_row[3:] == (None, 2, 1.5)
    assert math.isnan(null_date_row.avg_fare)


def test_report_sorts_by_date_then_chronological_time_bin(spark):
    time_bins = ["morning", "afternoon", "evening", "night"]
    expected = [(None, "night")] + [
        (date(2009, 1, day), time_bin) for day in (9, 10) for time_bin in time_bins
    ]
    df = create_local_df(spark, reversed(expected), "pickup_date date, time_bin string")
    assert analyst.sort_for_report(df).collect() == expected
