"""Tests for warehouse surrogate keys and dimension members across loads, reloads and failures."""

from collections import Counter
from math import floor

import pytest
from pyspark.sql.functions import lit

from cablake.jobs.warehouse import FOREIGN_KEYS, KeyCollisionError, Warehouse
from cablake.queries.loading import load_trip_warehouse
from tests.builders import make_raw_trip, staged, values
from tests.comparison import fetch_rows
from tests.stops import SimulatedJobFailure, stop_before_marker

JANUARY, FEBRUARY = "2009-01", "2009-02"
TRIPS_AFTER_REISSUE_SQL = """(
    WITH delivered AS (
        SELECT * FROM cab_trips WHERE source_month NOT IN (SELECT source_month FROM reissued_trips)
        UNION ALL SELECT * FROM reissued_trips
    ) $staging
)"""


def test_dimension_members_are_unique_and_retained_after_facts_are_replaced(
    spark, folder
):
    warehouse = Warehouse(folder)
    reverse_route = {
        "Start_Lon": -63.48,
        "Start_Lat": 38.72,
        "End_Lon": -63.5,
        "End_Lat": 38.7,
    }
    warehouse.load(
        staged(spark, [make_raw_trip(vendor_name=v) for v in (None, "", "a")]),
        [JANUARY],
    )
    initial_vendors = set(warehouse.dimensions["vendor"].read().collect())

    new_trips = [
        make_raw_trip(vendor_name=None, **reverse_route),
        make_raw_trip(source_month=FEBRUARY),
    ]
    results = []
    for _ in range(2):
        warehouse.load(staged(spark, new_trips), [JANUARY, FEBRUARY])
        results.append(sorted(warehouse.read().collect()))
    assert results[0] == results[1]
    assert [fact.vendor_name for fact in results[0]] == [None, "ABC"]
    assert results[0][0].start_key == results[0][1].end_key
    assert initial_vendors < set(warehouse.dimensions["vendor"].read().collect())
    assert [
        dimension.read().count() for dimension in warehouse.dimensions.values()
    ] == [4, 1, 1, 2]


def test_facts_are_not_published_before_their_dimension_members(spark, folder):
    warehouse = Warehouse(folder)
    warehouse.load(staged(spark, [make_raw_trip()]), [JANUARY])
    reissued_df = staged(spark, [make_raw_trip(vendor_name="new")])
    with pytest.raises(SimulatedJobFailure), stop_before_marker(spark, "/vendor/"):
        warehouse.load(reissued_df, [JANUARY])
    assert values(warehouse.read(), "vendor_name") == ["ABC"]
    warehouse.load(reissued_df, [JANUARY])
    assert values(warehouse.read(), "vendor_name") == ["NEW"]


def test_surrogate_key_collision_fails_load(spark, folder, monkeypatch):
    monkeypatch.setattr("cablake.jobs.warehouse.key_of", lambda *_: lit(1).cast("long"))
    with pytest.raises(KeyCollisionError, match="place"):
        Warehouse(folder).load(staged(spark, [make_raw_trip()]), [JANUARY])
    assert Warehouse(folder).facts.months() == []


def test_facts_match_staged_trips_and_keys_map_one_to_one_to_members(spark, tables):
    facts = load_trip_warehouse(spark, tables).collect()
    common_cols = [
        "source_month",
        "trip_pickup_datetime",
        "vendor_name",
        "payment_type",
    ]
    trips = fetch_rows(
        ", ".join([*common_cols, "start_lon", "end_lat"]),
        TRIPS_AFTER_REISSUE_SQL,
        tables,
    )
    actual = Counter(
        tuple(fact[name] for name in [*common_cols, "start_x", "end_y"])
        for fact in facts
    )
    assert actual == Counter(
        (*row, floor(x * 1000), floor(y * 1000)) for *row, x, y in trips
    )
    pairs = {
        (
            (dimension, fact[key_col]),
            (dimension, *(fact[name] for name in attribute_cols)),
        )
        for fact in facts
        for key_col, (dimension, attribute_cols) in FOREIGN_KEYS.items()
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({member for _, member in pairs})
    )
