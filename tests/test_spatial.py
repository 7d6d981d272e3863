"""Tests that grid-indexed spatial searches match a brute-force search anywhere on the globe."""

import math
from random import Random

import pytest

from cablake.operators.spatial import PolygonIndex, with_nearest_site
from cablake.plans.requests import ROWS_PER_TASK, match_to_trips
from cablake.schemas import FARE_REQUEST_SCHEMA
from cablake.sources.tables import create_local_df
from tests.builders import (
    NAN,
    ZONE_SCHEMA,
    ts,
    make_box,
    make_fare_request,
    make_raw_trip,
    staged,
    table,
    make_zone,
)

POINT = ("x", "y")
POINTS = "number int, x double, y double"


def create_indexed_df(spark, positions, schema=POINTS):
    return create_local_df(
        spark, [(n, *position) for n, position in enumerate(positions)], schema
    )


def great_circle_distance_metres(a, b) -> float:
    def to_unit_vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )


def test_points_are_assigned_to_containing_polygon_with_lowest_id(spark):
    concave_polygon = [(0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3)]
    polygons = [
        make_zone(1, [(0, 0), (9, 9)]),
        make_zone(2, [*make_box(-9, -9, 9, 9), (NAN, 0)]),
        make_zone(3, None),
        make_zone(4, make_box(0.49, 0.49, 0.51, 0.51)),
        make_zone(5, concave_polygon),
        make_zone(6, make_box(-170, -80, 1.4, 80)),
    ]
    expected = {
        (0.5, 0.5): 4,
        (0.5, 1): 5,
        (2.5, 2): 5,
        (1.2, 2): 6,
        (1.5, 2): None,
        (-99, -1): 6,
    }
    index = PolygonIndex(table(spark, polygons, ZONE_SCHEMA), "zone_id")
    result = index.locate(create_indexed_df(spark, expected), POINT, "found")
    assert [row.found for row in sorted(result.collect())] == list(expected.values())


def test_nearest_site_in_city_across_antimeridian_and_at_poles(spark):
    rng = Random(5)

    def generate_points(count):
        for _ in range(count):
            lon_offset = rng.uniform(-0.01, 0.01)
            lat_offset = rng.uniform(-0.01, 0.01)
            yield -63.5 + lon_offset, 38.7 + lat_offset
            yield math.copysign(180, lon_offset) - lon_offset, lat_offset
            yield rng.uniform(-180, 180), math.copysign(90, lat_offset) - lat_offset

    sites, points = list(generate_points(20)), list(generate_points(400))
    sites += sites[:6]
    nearest = (
        min((great_circle_distance_metres(p, site), n) for n, site in enumerate(sites))
        for p in points
    )
    expected = [
        (n, site, distance)
        for n, (distance, site) in enumerate(nearest)
        if distance <= 250
    ]

    invalid_sites = [(None, 38.7), (NAN, 38.7), (296.5, 38.7)]
    sites_df = create_indexed_df(
        spark, sites + invalid_sites, "site int, lon double, lat double"
    )
    result = with_nearest_site(
        create_indexed_df(spark, points), POINT, sites_df, "site", 250
    )
    actual = sorted(result.collect())
    assert [(row.number, row.site) for row in actual] == [row[:2] for row in expected]
    assert [row.metres for row in actual] == pytest.approx([row[2] for row in expected])


def test_request_matches_earliest_then_cheapest_candidate_trip(spark):
    def make_trip(pickup, fare, **overrides):
        return make_raw_trip(
            Trip_Pickup_DateTime=f"2009-01-15 {pickup}", Fare_Amt=fare, **overrides
        )

    trips = [make_trip("08:00:00", fare) for fare in (None, NAN, 12.0)]
    trips += [
        make_trip("08:00:00", 11.0, Start_Lat=38.70089),
        make_trip("08:00:00", 1.0, Start_Lat=38.70091),
    ]
    trips += [make_trip("08:00:00", 1.0, End_Lat=38.72091), make_trip("08:15:00", None)]
    fare_requests = [
        *[make_fare_request(1, "2009-01-15 08:00:00")] * 2,
        make_fare_request(2, "2009-01-15 08:00:00.5"),
        make_fare_request(3, "2009-01-15 07:44:59.5"),
        make_fare_request(4, "2009-01-15 08:00:00", end_lon=NAN),
    ]
    matches = match_to_trips(
        table(spark, fare_requests, FARE_REQUEST_SCHEMA), staged(spark, trips)
    )
    assert sorted(matches.collect()) == [
        (1, 5, ts("2009-01-15 08:00:00"), 11.0, 0),
        (2, 1, ts("2009-01-15 08:15:00"), None, 899.5),
        (3, 0, None, None, None),
        (4, 0, None, None, None),
    ]


def test_all_requests_are_matched_when_skewed_to_one_location(spark):
    num_requests = 3 * ROWS_PER_TASK
    requests_df = table(
        spark, [make_fare_request(i) for i in range(num_requests)], FARE_REQUEST_SCHEMA
    )
    trips = staged(spark, [make_raw_trip(Fare_Amt=fare) for fare in range(5, 55)])
    match_counts = (
        match_to_trips(requests_df, trips).groupBy("candidates", "fare_amt").count()
    )
    assert match_counts.collect() == [(50, 5.0, num_requests)]
