"""Reporting queries on demand and fares over time."""

from pyspark.sql import DataFrame, SparkSession

from cablake.jobs.processing import publish_route_sketches
from cablake.plans import analyst, demand, fares, sketches
from cablake.plans.staging import stage
from cablake.queries.inputs import (
    read_delivery,
    create_scratch_lake,
    build_staged_trips,
)


def calendar_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up the analyst metrics by day, month, year and overall, per vendor and across vendors."""
    return analyst.rollup_by_calendar(build_staged_trips(spark, tables))


def payment_mix_and_tips(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize monthly trip share, revenue and tips by payment type."""
    return fares.payment_mix(build_staged_trips(spark, tables))


def hour_of_week_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize demand, speed, price per mile and detours by hour of the week."""
    return demand.week_profile(build_staged_trips(spark, tables))


def daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return trips and fares for every date in the delivery's range, with weekly and yearly trends."""
    delivery = read_delivery(spark, tables)
    return demand.trend(
        stage(delivery.rows), demand.dates_spanning(spark, delivery.months)
    )


def unusual_demand_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Find dates and time bins with at least twice or at most half their weekday's typical trip count."""
    delivery = read_delivery(spark, tables)
    return demand.unusual_bins(
        stage(delivery.rows), demand.dates_spanning(spark, delivery.months)
    )


def peak_trips_under_way(spark: SparkSession, tables: str) -> DataFrame:
    """Compute peak concurrent trips per day as a proxy for the required fleet size."""
    return demand.daily_peaks(build_staged_trips(spark, tables))


def fare_percentiles_by_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact fare percentiles and median duration by one-mile distance bucket and time bin."""
    return fares.percentiles_by_distance(build_staged_trips(spark, tables))


def monthly_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a month-over-month price index for comparable trips and flag inferred tariff changes."""
    return fares.price_index(build_staged_trips(spark, tables))


def top_fares_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most expensive trips per day, including ties."""
    return fares.dearest_trips(build_staged_trips(spark, tables))


def approx_trip_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of the fare and features, per month and overall."""
    return sketches.quantile_estimates(build_staged_trips(spark, tables))


def approx_distinct_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate monthly and cumulative distinct route counts from one stored sketch per month."""
    lake = create_scratch_lake(spark)
    delivery = read_delivery(spark, tables)
    publish_route_sketches(lake, stage(delivery.rows), delivery.months)
    return sketches.route_counts(lake.route_sketches.read())
