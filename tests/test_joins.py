"""Tests that salted, tiled and broadcast joins return the same rows as a plain join."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from cablake.operators.joins import Lookup, salted_join, tiled_join
from cablake.plans import requests
from cablake.schemas import FARE_REQUEST_SCHEMA
from cablake.session import default_settings
from cablake.sources.tables import create_local_df
from tests.builders import (
    make_fare_request,
    make_metered_trips,
    make_raw_trip,
    staged,
    table,
)
from tests.comparison import get_physical_plan

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture
def facts(spark):
    """Skewed fact table of 3,000 rows: a third have key 0 and some have a null key."""
    return spark.range(3000).selectExpr(
        "id", "if(id < 1000, 0, nullif(id % 500, 7)) AS key"
    )


@pytest.fixture
def names(spark):
    rows = [(key, f"name {key}") for key in range(400)] + [
        (0, "other name"),
        (None, "no key"),
    ]
    return create_local_df(spark, rows, "key int, name string")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_plain_join(facts, names, how):
    salted = salted_join(facts, names, ["key"], how, rows_per_salt=200)
    assert Counter(salted.collect()) == Counter(facts.join(names, "key", how).collect())


def test_skew_joins_support_complex_types_and_dotted_column_names(facts, names):
    extra_cols = (
        "struct(map('id', id)) AS nested",
        "parse_json(string(id)) AS loose",
        "1 AS `a.b`",
    )
    wide_df = facts.selectExpr("*", *extra_cols)
    names = names.withColumn("key", col("key").cast("long"))
    projection = "id", "name", "nested.col1['id']", "string(loose)", "`a.b`"
    expected = Counter(wide_df.join(names, "key").selectExpr(*projection).collect())
    salted = salted_join(wide_df, names, ["key"], rows_per_salt=200)
    for joined in (salted, tiled_join(wide_df, names, "key", 200)):
        assert Counter(joined.selectExpr(*projection).collect()) == expected


def test_salted_join_spreads_hot_key_across_partitions(spark, facts, names):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = salted_join(facts, names, ["key"], rows_per_salt=50)
        key_partition_pairs = set(joined.select("key", spark_partition_id()).collect())
    partitions_per_key = Counter(key for key, _ in key_partition_pairs)
    assert partitions_per_key.pop(0) >= 5
    assert set(partitions_per_key.values()) == {1}


@pytest.mark.parametrize(("limit", "is_small"), [(402, True), (401, False)])
def test_lookup_is_broadcast_only_within_row_limit(facts, names, limit, is_small):
    joined = Lookup(names, broadcast_rows=limit).join_to(facts, ["key"], "left")
    assert ("Broadcast" in get_physical_plan(joined)) == is_small
    assert Counter(joined.collect()) == Counter(
        facts.join(names, "key", "left").collect()
    )


def test_large_lookup_splits_into_broadcastable_parts(names):
    parts = Lookup(names, broadcast_rows=10).split_by("key", [0, 1])
    assert [(part.is_small, part.rows.count()) for part in parts] == [
        (True, 2),
        (True, 1),
    ]


def test_tiled_join_matches_plain_join(facts):
    right_df = facts.filter("id % 4 = 0").withColumnRenamed("id", "other")
    tiled = tiled_join(facts, right_df, "key", 100)
    plain = facts.join(right_df, "key")
    assert tiled.count() == plain.count()
    assert plain.exceptAll(tiled).isEmpty()


def test_skewed_route_bucket_is_split_and_unrequested_trips_are_filtered_before_join(
    spark, monkeypatch
):
    captured_routes = []

    def spy_tiled_join(searches, routes, key, _):
        captured_routes.append(routes)
        return tiled_join(searches, routes, key, rows_per_side=10)

    monkeypatch.setattr(requests, "tiled_join", spy_tiled_join)
    skewed_trips = [
        make_raw_trip(End_Lat=38.72 + n / 1e7, Fare_Amt=100.0 - n) for n in range(90)
    ]
    requests_df = table(spark, [make_fare_request(1)], FARE_REQUEST_SCHEMA)
    matches = requests.match_to_trips(
        requests_df, staged(spark, skewed_trips + make_metered_trips("2009-02", 50))
    )
    assert matches.select("candidates", "fare_amt").collect() == [(90, 11)]
    assert "_rights" in get_physical_plan(matches)
    assert captured_routes[0].count() == len(skewed_trips)
