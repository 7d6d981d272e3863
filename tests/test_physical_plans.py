"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from cablake.jobs import landing, staging
from cablake.plans import analyst
from cablake.plans.staging import filter_plausible
from cablake.queries import models, places, quality, reports
from cablake.queries.inputs import read_delivery, build_staged_trips
from tests.comparison import get_physical_plan


def test_staging_pushes_down_filters_and_shuffles_once(spark, odd_tables):
    plan = get_physical_plan(build_staged_trips(spark, odd_tables))
    assert "LessThanOrEqual(End_Lat,90.0)" in re.search("PushedFilters: .*", plan)[0]
    assert plan.count("hashpartitioning") == 1


def test_analyst_table_prunes_columns_and_partitions(spark, lake, odd_tables):
    delivery = read_delivery(spark, odd_tables)
    landing.land(lake, delivery)
    staging.stage_months(lake, delivery.months)
    january = analyst.build_monthly_tables(lake.staging.read(["2009-01"]))
    scanned_cols = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", get_physical_plan(january))[1]
    )
    assert scanned_cols == [
        "trip_pickup_datetime",
        "passenger_count",
        "fare_amt",
        "haversine_distance",
    ]
    assert all("source_month=2009-01" in file for file in january.inputFiles())


def test_filter_on_stored_trips_is_pushed_down(spark, lake, odd_tables):
    delivery = read_delivery(spark, odd_tables)
    staging.publish_staged(lake, delivery.rows, delivery.months)
    pushed_filters = re.search(
        "PushedFilters: .*", get_physical_plan(filter_plausible(lake.staging.read()))
    )[0]
    assert "LessThanOrEqual(haversine_distance,100.0)" in pushed_filters


def test_anomaly_scoring_does_not_recompute_staged_trips(spark, odd_tables):
    assert "hashpartitioning" not in get_physical_plan(
        models.trip_anomaly_scores(spark, odd_tables)
    )


def test_distance_filter_does_not_recompute_distance(spark, odd_tables):
    assert (
        get_physical_plan(reports.hour_of_week_profile(spark, odd_tables)).count(
            "ATAN2"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [places.pickup_zone_metrics, places.nearest_stand_metrics]
)
def test_pickup_spatial_joins_do_not_shuffle_by_location(spark, odd_tables, query):
    assert not re.search(
        r"hashpartitioning\((_cell|_size|_x)",
        get_physical_plan(query(spark, odd_tables)),
    )


def test_requests_exploded_to_grid_cells_are_not_broadcast(spark, odd_tables):
    assert "Broadcast" not in get_physical_plan(
        places.match_requests_to_trips(spark, odd_tables)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_tables):
    assert "row_number(), 10, Partial" in get_physical_plan(
        quality.vendor_reporting_gaps(spark, odd_tables)
    )
