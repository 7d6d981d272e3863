"""Tests that sketch estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import exp, rand, randn, when

from cablake.plans import sketches
from cablake.queries import reports
from cablake.schemas import COORDINATE_COLS, FEATURE_AND_FARE_COLS, MONTH_COL
from tests.comparison import fetch_pandas_df


def assert_quantiles_within_bounds(estimates, trips):
    trips_by_period = {"all": trips, **dict(list(trips.groupby(MONTH_COL)))}
    finite_values = {
        (period, measure): np.sort(values[np.isfinite(values)])
        for period, period_trips in trips_by_period.items()
        for measure in FEATURE_AND_FARE_COLS
        if np.isfinite(values := period_trips[measure].to_numpy(float)).any()
    }
    expected_keys = [
        (*key, percent) for key in finite_values for percent in (1, 25, 50, 75, 99)
    ]
    assert sorted(row[:3] for row in estimates) == sorted(expected_keys)
    for period, measure, percent, count, estimate in estimates:
        values = finite_values[period, measure]
        # Allow for floating-point differences between the two engines' distances.
        ranks = np.flatnonzero(np.isclose(values, estimate, rtol=1e-9, atol=0)) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percent / 100).min() <= 0.001 * count + 1


def test_trip_quantile_estimates_are_within_bounds(spark, tables):
    estimates = reports.approx_trip_quantiles(spark, tables).collect()
    assert_quantiles_within_bounds(estimates, fetch_pandas_df("staged", tables))


def test_quantile_estimates_are_within_bounds_when_input_exceeds_sketch_size(spark):
    measures = {
        name: exp(randn(seed)) for seed, name in enumerate(FEATURE_AND_FARE_COLS)
    }
    month = when(rand(9) < 0.7, "2009-01").otherwise("2009-02")
    trips = spark.range(30 * sketches.QUANTILE_SKETCH_SIZE).withColumns(
        {MONTH_COL: month, **measures}
    )
    estimates = sketches.quantile_estimates(trips).collect()
    assert_quantiles_within_bounds(estimates, trips.toArrow().to_pandas())


def test_monthly_and_cumulative_distinct_route_estimates_are_within_bounds(
    spark, tables
):
    expected, cumulative_routes = [], set()
    for month, trips in fetch_pandas_df("staged", tables).groupby(MONTH_COL):
        routes = set(
            map(tuple, np.floor(trips[list(COORDINATE_COLS)].to_numpy() * 1000))
        )
        cumulative_routes |= routes
        counts = (
            pytest.approx(len(route_set), rel=0.05, abs=2)
            for route_set in (routes, cumulative_routes)
        )
        expected.append((month, len(trips), *counts))
    assert sorted(reports.approx_distinct_routes(spark, tables).collect()) == expected
