"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import date, timedelta
from math import pi, sqrt

import pytest
from pytest import approx

from cablake.queries.catalog import QUERIES
from tests.builders import (
    INF,
    NAN,
    ts,
    make_box,
    make_correction,
    make_fare_request,
    make_metered_trips,
    make_raw_trip,
    make_zone,
    make_zone_trip,
)
from tests.odd_tables import write_tables

day = date.fromisoformat
KM_PER_DEGREE = 6371 * pi / 180
CITY_ZONES = [
    make_zone(1, make_box(-63.51, 38.69, -63.49, 38.71)),
    make_zone(2, make_box(-63.49, 38.71, -63.47, 38.73)),
]


def trip(pickup: str | None, minutes: float = 10, **overrides) -> dict:
    """Build a raw trip whose source month defaults to its pickup month."""
    if pickup is None:
        return make_raw_trip(Trip_Pickup_DateTime=None, **overrides)
    time_fields = {
        "Trip_Pickup_DateTime": str(ts(pickup)),
        "Trip_Dropoff_DateTime": str(ts(pickup) + timedelta(minutes=minutes)),
        "source_month": pickup[:7],
    }
    return make_raw_trip(**time_fields | overrides)


def make_distinct_rows(count: int, row: dict) -> list[dict]:
    """Return copies of a row with different tolls, so deduplication keeps them all."""
    tolls_col = "Tolls_Amt" if "Tolls_Amt" in row else "tolls_amount"
    return [row | {tolls_col: float(i)} for i in range(count)]


@pytest.fixture
def report(spark, tmp_path):
    """Provide a helper that runs a named query on the given tables and sorts rows nulls first."""

    def run(query_name: str, cab_trips=(), **tables) -> list[tuple]:
        result_df = QUERIES[query_name](
            spark, write_tables(tmp_path, cab_trips=cab_trips, **tables)
        )
        return sorted(
            result_df.collect(), key=lambda row: [(v is not None, v) for v in row]
        )

    return run


def test_yearly_metrics_group_by_pickup_year_and_weight_trips_equally(report):
    trips = [
        *make_distinct_rows(2, trip("2009-01-01 05:00", Fare_Amt=10.0)),
        trip("2009-12-31 11:59:59", Fare_Amt=40.0, Passenger_Count=None),
        trip("2008-12-31 23:00", source_month="2009-01", Fare_Amt=None),
        trip(None),
    ]
    assert [row[:5] for row in report("yearly_metrics", trips)] == [
        (None, "night", 10, 2, 1),
        (2008, "night", None, 2, 1),
        (2009, "morning", 20, 4, 3),
    ]


def test_rollup_distinguishes_null_vendor_from_subtotal(report):
    trips = [
        trip("2009-02-03", vendor_name=None, Fare_Amt=4.0),
        trip("2009-02-04"),
        trip(None),
    ]
    periods = [("all", None), ("month", day("2009-02-01")), ("year", day("2009-01-01"))]
    vendors = [(False, None, 4, 2, 1), (False, "ABC", 10, 2, 1), (True, None, 7, 4, 2)]
    actual = [row[:7] for row in report("calendar_rollup", trips)]
    assert actual[:3] + actual[7:] == [
        (*period, *vendor) for period in periods for vendor in vendors
    ]
    assert [row[:5] for row in actual[3:7]] == [
        ("day", day("2009-02-03"), False, None, 4),
        ("day", day("2009-02-03"), True, None, 4),
        ("day", day("2009-02-04"), False, "ABC", 10),
        ("day", day("2009-02-04"), True, None, 10),
    ]


def test_rolling_week_spans_year_boundary_and_year_to_date_total_resets(report):
    trips = [
        trip("2008-12-01"),
        *make_distinct_rows(2, trip("2008-12-26")),
        *make_distinct_rows(4, trip("2009-01-02")),
        trip("2009-01-02", Fare_Amt=INF),
        trip("2036-01-01", source_month="2009-01"),
    ]
    actual = {str(row[0]): row[1:] for row in report("daily_trend", trips)}
    assert len(actual) == 62
    assert actual["2008-12-02"] == (0, 0, 1 / 2, None, 10)
    assert actual["2008-12-26"] == (2, 20, 2 / 7, None, 30)
    assert actual["2009-01-01"] == (0, 0, 2 / 7, None, 0)
    assert actual["2009-01-02"] == (5, 40, 5 / 7, 2.5, 40)


def test_demand_at_exactly_half_or_twice_the_median_is_unusual(report):
    mondays = {"02": 2, "09": 3, "16": 5, "23": 8}
    tuesdays = {"03": 1, "10": 1, "17": 1}
    counts = (mondays | tuesdays).items()
    trips = [
        row
        for day_of_month, count in counts
        for row in make_distinct_rows(count, trip(f"2009-02-{day_of_month} 18:00"))
    ]
    assert report("unusual_demand_bins", trips) == [
        (day("2009-02-02"), "evening", 2, 4, "low"),
        (day("2009-02-23"), "evening", 8, 4, "high"),
        (day("2009-02-24"), "evening", 0, 1, "low"),
    ]


def test_peak_concurrency_treats_dropoff_time_as_exclusive(report):
    consecutive_trips = [trip("2009-01-01 23:40"), trip("2009-01-01 23:50")]
    overnight_trips = [
        *make_distinct_rows(2, trip("2009-01-05 23:55")),
        trip("2009-01-06 01:00", 181),
    ]
    assert report("peak_trips_under_way", consecutive_trips + overnight_trips) == [
        (day("2009-01-01"), 1, ts("2009-01-01 23:40"), 1200),
        (day("2009-01-05"), 2, ts("2009-01-05 23:55"), 600),
        (day("2009-01-06"), 2, ts("2009-01-06 00:00"), 600),
    ]


def test_top_fares_include_ties_at_rank_three(report):
    fares = [INF, NAN, 50.0, 50.0, 30.0, 30.0, 29.0]
    trips = [
        make_raw_trip(Fare_Amt=fare, Tolls_Amt=float(i)) for i, fare in enumerate(fares)
    ]
    actual = report("top_fares_per_day", [*trips, trip(None, Fare_Amt=99.0)])
    assert [(row.fare_rank, row.fare_amt) for row in actual] == [
        (1, 50),
        (1, 50),
        (3, 30),
        (3, 30),
    ]


def test_payment_types_normalize_case_and_spaces_but_not_tabs(report):
    trips = [
        make_raw_trip(Payment_Type=" cash ", Fare_Amt=30.0, Tip_Amt=4.0),
        make_raw_trip(Tip_Amt=None),
        make_raw_trip(Payment_Type="Cash\t"),
        make_raw_trip(Payment_Type=None),
        make_raw_trip(Fare_Amt=0.0),
    ]
    assert [row[1:] for row in report("payment_mix_and_tips", trips)] == [
        (None, 1, 0.25, 10, 0, 0, 0),
        ("CASH", 2, 0.5, 40, 4, 0.1, 0.5),
        ("CASH\t", 1, 0.25, 10, 0, 0, 0),
    ]


def test_hour_of_week_profile_uses_ratios_of_sums_and_iso_weekdays(report):
    northbound = {"End_Lon": -63.5, "End_Lat": 38.71}
    trips = [
        trip("2009-01-04 23:00", 10, Trip_Distance=1.0, Fare_Amt=6.0, **northbound),
        trip("2009-01-11 23:59", 20, Trip_Distance=7.0, Fare_Amt=18.0, **northbound),
        trip("2009-01-11 23:59", 20, Fare_Amt=500.5),
    ]
    detour_ratio = 8 * 1.609344 / (0.02 * KM_PER_DEGREE)
    assert report("hour_of_week_profile", trips) == [
        (7, 23, 2, 12, 16, 3, approx(detour_ratio))
    ]


def test_raw_row_count_reconciles_with_duplicate_invalid_and_staged_rows(report):
    trips = [
        *[make_raw_trip(mta_tax=0.5, Tip_Amt=NAN)] * 3,
        *[make_raw_trip(End_Lat=90.5)] * 2,
        make_raw_trip(mta_tax=0.5, End_Lat=90.0, Trip_Pickup_DateTime=None),
        make_raw_trip(mta_tax=0.5, Trip_Dropoff_DateTime="2009-02-30 10:00:00"),
    ]
    assert report("staging_row_balance", trips) == [("2009-01", 7, 3, 1, 3, 1, 1)]


def test_column_profile_counts_nan_separately_and_measures_length_in_code_points(
    report,
):
    fares = [None, NAN, INF, 0.0, -0.0, -3.0]
    names = ["", "a", "A", "a", "é\U0001f695", None]
    trips = [
        make_raw_trip(Fare_Amt=fare, vendor_name=name)
        for fare, name in zip(fares, names)
    ]
    actual = {row.column_name: row[2:] for row in report("raw_column_profile", trips)}
    assert len(actual) == 18
    assert actual["Fare_Amt"] == (6, 1, 1, 3, -3, 0, None)
    assert actual["vendor_name"] == (6, 1, 0, 4, None, None, 2)
    assert actual["mta_tax"] == (6, 6, 0, 0, None, None, None)


def test_reissue_diff_counts_each_duplicate_row(report):
    duplicate = make_raw_trip(Tip_Amt=NAN)
    before = [
        duplicate,
        duplicate,
        duplicate,
        make_raw_trip(vendor_name=None),
        make_raw_trip(source_month="2009-02"),
    ]
    after = [
        duplicate,
        make_raw_trip(vendor_name=" abc"),
        make_raw_trip(source_month="2010-01"),
    ]
    assert report("reissue_changes", before, reissued_trips=after) == [
        ("2009-01", None, 0, 1, 0),
        ("2009-01", "ABC", 1, 2, 1),
        ("2010-01", "ABC", 0, 0, 1),
    ]


def test_plausibility_upper_bounds_are_inclusive(report):
    trips = [
        trip("2009-01-01", 180, Fare_Amt=500.0, Trip_Distance=100.0),
        trip("2009-01-01", 0, Fare_Amt=NAN),
        make_raw_trip(vendor_name="", End_Lon=0.0, End_Lat=0.0),
        make_raw_trip(vendor_name=None, Trip_Distance=None),
    ]
    assert [row[1:] for row in report("implausible_trip_counts", trips)] == [
        (None, 1, 0, 1, 0, 0, 0, 0),
        ("", 1, 0, 0, 0, 1, 0, 1),
        ("ABC", 2, 1, 0, 1, 0, 1, 0),
    ]


def test_decimal_half_cents_round_away_from_zero(report):
    fares = [-1.005, 0.145, 1.005, 1.115, 2.675, 8.325, 0.004, 2e9, NAN]
    trips = [
        make_raw_trip(Fare_Amt=fare, surcharge=None, Total_Amt=0.0) for fare in fares
    ]
    actual = [
        row[3:] for row in report("fare_total_mismatches", [*trips, make_raw_trip()])
    ]
    assert actual == [(cents, 0, -cents) for cents in (-101, 15, 101, 112, 268, 833)]


def test_gap_of_exactly_sixty_seconds_counts_as_resend(report):
    times = ["2009-01-31 23:59:30", "2009-02-01 00:00:31", "2009-02-01 00:01:32"]
    trips = [
        *map(trip, times),
        *make_distinct_rows(2, trip("2009-02-01 00:00:30", vendor_name="abc")),
    ]
    trips += [trip(f"2009-01-01 00:00:0{second}", vendor_name=None) for second in "12"]
    assert [row[5:] for row in report("resent_trips", trips)] == [
        (ts("2009-02-01 00:00:30"), ts("2009-01-31 23:59:30"), 60, 2),
        (ts("2009-02-01 00:00:31"), ts("2009-02-01 00:00:30"), 1, 1),
    ]


def test_lateness_is_a_signed_difference_in_calendar_months(report):
    trips = [
        trip("2008-12-31", source_month=month)
        for month in ("2008-11", "2008-12", "2009-02")
    ]
    assert report("late_trips_by_month", [*trips, trip("2008-12-01"), trip(None)]) == [
        ("2008-12", "2008-11", -1, 1, 0.25),
        ("2008-12", "2008-12", 0, 2, 0.75),
        ("2008-12", "2009-02", 2, 1, 1),
    ]


def test_reporting_gaps_break_ties_by_start_time_and_ignore_late_trips(report):
    trips = [trip(f"2009-01-31 {hour:02}:00") for hour in range(12)] + [
        trip("2009-02-01 11:00")
    ]
    ignored_trips = [
        trip("2009-01-31 20:00", source_month="2009-02"),
        make_raw_trip(vendor_name="ONCE"),
    ]
    actual = report("vendor_reporting_gaps", trips + ignored_trips)
    assert actual[0] == (
        "ABC",
        1,
        ts("2009-01-31 11:00"),
        ts("2009-02-01 11:00"),
        86_400,
    )
    assert [(row[1], row[2].hour, row[4]) for row in actual[1:]] == [
        (hour + 2, hour, 3600) for hour in range(9)
    ]


def test_deduplicates_cleaned_trips_across_months(report):
    trips = [
        make_raw_trip(source_month="2009-03", vendor_name=" abc", Tolls_Amt=None),
        make_raw_trip(Payment_Type="CASH"),
        make_raw_trip(),
        make_raw_trip(vendor_name="ABC\t"),
    ]
    assert [(row[0], *row[-3:]) for row in report("dedupe_across_months", trips)] == [
        ("ABC", "2009-01", "2009-03", 3),
        ("ABC\t", "2009-01", "2009-01", 1),
    ]


def test_three_source_layouts_are_normalized_to_common_schema(report):
    text_trip = make_raw_trip(Passenger_Count=" +3 ", Trip_Distance="2,5")
    zone_trip = make_zone_trip(
        vendor_code=" b", passenger_count=2**31, payment_code=5, tip_amount=NAN
    )
    actual = report(
        "unify_trip_layouts",
        [make_raw_trip(End_Lat=NAN)] * 2,
        text_trips=[text_trip],
        zone_trips=make_distinct_rows(2, zone_trip),
    )
    assert [(row[0], row[2], *row[5:]) for row in actual] == [
        ("cab_trips", "ABC", 2, 2.5, "CASH", 10, 0, 10.5),
        ("text_trips", "ABC", 3, None, "CASH", 10, 0, 10.5),
        *[("zone_trips", "B", None, 2, "CHÈQUE", 10, 0, 10)] * 2,
    ]


def test_grid_cells_round_down_and_both_endpoints_use_pickup_time_bin(report):
    endpoints = {
        "Start_Lon": -0.001,
        "Start_Lat": 0.019,
        "End_Lon": 0.0,
        "End_Lat": 0.0,
    }
    trips = [
        trip("2009-01-01 11:55", Fare_Amt=fare, **endpoints) for fare in (8.0, NAN)
    ]
    assert report("grid_pickups_and_dropoffs", trips) == [
        (-1, 1, "morning", 2, 0, -2, 8),
        (0, 0, "morning", 0, 2, 2, None),
    ]


def test_top_destinations_break_ties_by_cell_and_compute_shares_over_all_routes(report):
    base_coords = {"Start_Lon": 0.001, "Start_Lat": 0.001, "End_Lat": 0.005}
    trips = [
        make_raw_trip(End_Lon=0.005 + cell / 100, **base_coords) for cell in range(7)
    ]
    actual = report(
        "top_destinations_per_cell", [*trips, trips[6] | {"Fare_Amt": 20.0}]
    )
    assert actual[0] == (0, 0, 1, 6, 0, 2, 0.25, 15, 12.5)
    assert actual[1:] == [
        (0, 0, cell + 2, cell, 0, 1, 0.125, 10, 12.5) for cell in range(4)
    ]


def test_frequent_pickup_spots_require_minimum_share_of_trips(report):
    scattered_trips = [make_raw_trip(Start_Lon=1 + i / 100) for i in range(1_100)]
    hotspot_trips = make_distinct_rows(
        3, make_raw_trip(Start_Lon=0.0, Start_Lat=-0.0005)
    )
    assert report("frequent_pickup_spots", scattered_trips + hotspot_trips) == [
        (0, -1, 3, 1_103)
    ]


def test_unknown_zones_are_grouped_under_null_borough(report):
    zones = [
        make_zone(1, None, "North"),
        make_zone(2, None, "north"),
        make_zone(3, None, None),
    ]
    unmapped_trips = [
        make_zone_trip(dropoff_zone_id=zone_id, fare_amount=fare)
        for zone_id, fare in [(3, 4.0), (9, NAN)]
    ]
    trips = [
        make_zone_trip(),
        make_zone_trip(),
        make_zone_trip(dropoff_zone_id=None),
        *unmapped_trips,
    ]
    assert [
        row[1:] for row in report("borough_flows", zone_trips=trips, city_zones=zones)
    ] == [
        ("North", None, 3, 7, 2, 0.75),
        ("North", "north", 1, 10, 2, 0.25),
    ]


def test_fare_outliers_exceed_twice_the_lower_median(report):
    trips = [
        make_zone_trip(fare_amount=fare)
        for fare in (0.0, 8.0, 9.0, 10.0, 19.0, 20.0, 20.5, 20.5)
    ]
    return_trip = make_zone_trip(pickup_zone_id=2, dropoff_zone_id=1, fare_amount=90.0)
    actual = report("route_fare_outliers", zone_trips=[*trips, return_trip])
    assert actual == [(1, 2, "ABC", ts("2010-04-15 08:00"), 20.5, 10, 6)]


def test_backtest_evaluates_model_on_next_calendar_month_only(report):
    # December's model predicts 3 + 2 * 2.5 + 0.25 * 12 = 11 for the January trips.
    december = make_metered_trips("2008-12")
    january = [trip("2009-01-01", 12, Fare_Amt=fare) for fare in (10.0, 18.0)]
    mean_fare = sum(row["Fare_Amt"] for row in december) / 12
    baseline_rmse = sqrt(((10 - mean_fare) ** 2 + (18 - mean_fare) ** 2) / 2)
    (actual,) = report(
        "backtest_fare_model", december + january + make_metered_trips("2009-03")
    )
    assert actual[:3] == ("2008-12", "2009-01", 2)
    assert actual[3:] == approx((5, 4, 1 - 50 / 32, baseline_rmse))


def test_residuals_that_cancel_overall_are_reported_per_segment(report):
    # The model predicts 11. Residuals of -4, +1 and +3 on identical features don't change the fit.
    fares = [(None, 7.0), ("B", 12.0), ("B", 14.0)]
    trips = [
        trip("2009-01-01 12:00", 12, vendor_name=v, Fare_Amt=fare) for v, fare in fares
    ]
    trips += [*make_metered_trips("2009-01"), trip("2009-02-01 12:00", vendor_name="B")]
    first, *_, last = report("fare_residuals_by_segment", trips)
    assert tuple(first) == approx((None, "afternoon", 1, 7, 11, 4, 4))
    assert tuple(last) == approx(("B", "afternoon", 2, 13, 11, 2, sqrt(5)))


def test_single_implausible_trip_flips_correlation_sign(report):
    miles_and_fares = [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (6.0, -2.0), (1.0, NAN)]
    trips = [
        make_raw_trip(Trip_Distance=miles, Fare_Amt=fare)
        for miles, fare in miles_and_fares
    ]
    actual = report("feature_correlations", trips)
    assert len(actual) == 12
    assert [row for row in actual if row.correlation is not None] == [
        ("plausible", "fare_amt", "trip_distance", 3, approx(0.5)),
        ("usable", "fare_amt", "trip_distance", 4, approx(-11 / 14)),
    ]


def test_feature_drift_handles_tied_values(report):
    fares_by_month = {
        "2008-12": [1.0, 2.0, 2.0, 3.0],
        "2009-01": [2.0, 4.0, INF],
        "2009-03": [9.0],
    }
    trips = [
        make_raw_trip(source_month=month, Fare_Amt=fare, Tolls_Amt=float(i))
        for month, fares in fares_by_month.items()
        for i, fare in enumerate(fares)
    ]
    stable_features = ("haversine_distance", "trip_distance", "trip_duration")
    assert report("feature_drift", trips) == [
        ("2009-01", "fare_amt", 2, 4, 0.5),
        *(("2009-01", feature, 3, 4, 0) for feature in stable_features),
    ]


def test_price_index_uses_only_comparable_trips(report):
    trips = [
        trip("2008-12-01", Fare_Amt=10.0),
        *(trip("2009-01-01", Fare_Amt=fare) for fare in (9.0, 16.0)),
        trip("2009-01-01", Trip_Distance=30.0, Fare_Amt=90.0),
        trip("2009-02-01", Fare_Amt=12.24),
        trip("2009-04-01", Fare_Amt=50.0),
    ]
    assert report("monthly_price_index", trips) == [
        ("2009-01", 2, approx(1.2), True),
        ("2009-02", 1, approx(1.02), False),
    ]


def test_reports_impact_of_each_correction_type(report):
    trips = [
        *make_distinct_rows(2, make_raw_trip(Total_Amt=10.0)),
        trip("2009-01-02", Total_Amt=4.0),
    ]
    pickup_overrides = [
        {"Trip_Pickup_DateTime": f"2009-01-0{day_of_month} 00:00:00"}
        for day_of_month in (2, 3, 4)
    ]
    corrections = [
        make_correction(1, "2009-03-01", Total_Amt=25.0),
        make_correction(2, "2009-02-01", "void"),
        make_correction(3, "2009-03-01", "void", **pickup_overrides[0]),
        make_correction(4, "2009-03-01", Total_Amt=7.0, **pickup_overrides[1]),
        make_correction(5, "2009-03-01", "void", **pickup_overrides[2]),
    ]
    actual = report("correction_impact", trips, trip_corrections=corrections)
    assert actual == [("2009-01", "ABC", 1, 1, 1, 1, -1, 25 - 20 - 4 + 7)]


def test_endpoint_is_repaired_only_if_swapped_coordinates_are_in_city(report):
    trips = [
        make_raw_trip(),
        make_raw_trip(End_Lon=38.705, End_Lat=-63.5),
        make_raw_trip(End_Lon=9.0),
    ]
    (actual,) = report("repair_swapped_coordinates", trips, city_zones=CITY_ZONES)
    assert actual[3:9] == (-63.5, 38.7, -63.5, 38.705, False, True)
    assert actual.recorded_km > 10_000
    assert actual.repaired_km == approx(0.005 * KM_PER_DEGREE)


def test_maps_coordinates_to_zones_and_payment_types_to_codes(report):
    trips = [
        make_raw_trip(Payment_Type="chèque"),
        make_raw_trip(End_Lon=9.0, Payment_Type="barter"),
    ]
    assert [
        row[5:8] for row in report("trips_in_zone_layout", trips, city_zones=CITY_ZONES)
    ] == [
        (1, None, None),
        (1, 2, 5),
    ]


def test_quote_accuracy_compares_quotes_with_subsequent_trips(report):
    # December's model quotes 3 + 2 * 2 + 0.25 * 8 = 9.
    trips = [
        trip("2009-01-01 10:05", Fare_Amt=10.0),
        trip("2009-01-02 10:05", Fare_Amt=6.0),
    ]
    requests = [
        make_fare_request(day_of_month, f"2009-01-0{day_of_month} 10:00")
        for day_of_month in (1, 2, 3)
    ]
    (actual,) = report(
        "quote_accuracy", make_metered_trips("2008-12") + trips, fare_requests=requests
    )
    assert tuple(actual) == approx(("2008-12", 3, 2, 1, 2, 0.5))
