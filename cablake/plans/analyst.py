"""Analyst metrics (average fare, passengers, trips, average distance) aggregated by period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    grouping,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
)

from cablake.functions.clock import time_bin_rank
from cablake.operators.enrichment import (
    with_pickup_date,
    with_time_bin,
    drop_coordinates,
)
from cablake.schemas import FARE_COL, MONTH_COL, PICKUP_COL, VENDOR_COL

DATE_BIN_KEY = ("pickup_date", "time_bin")
MEAN_COMPONENT_COLS = ("fare_sum", "fares", "distance_sum", "distances")
SUM_COLS = (*MEAN_COMPONENT_COLS, "total_passengers", "total_trips")


def metric_aggs() -> list[Column]:
    """Return the four metric aggregates for staged trips. Nulls are skipped and NaN propagates."""
    return [
        avg(FARE_COL).alias("avg_fare"),
        F.sum("passenger_count").alias("total_passengers"),
        count("*").alias("total_trips"),
        avg("haversine_distance").alias("avg_distance"),
    ]


def sums() -> list[Column]:
    """Return the partial sums and counts for the metrics. Unlike means, these are additive."""
    return [
        F.sum(FARE_COL).alias("fare_sum"),
        count(FARE_COL).alias("fares"),
        F.sum("passenger_count").alias("total_passengers"),
        count("*").alias("total_trips"),
        F.sum("haversine_distance").alias("distance_sum"),
        count("haversine_distance").alias("distances"),
    ]


def metric_aggs_from_sums() -> list[Column]:
    """Return the four metric aggregates over the output of `sums`, weighting trips equally."""
    return [
        try_divide(F.sum("fare_sum"), F.sum("fares")).alias("avg_fare"),
        F.sum("total_passengers").alias("total_passengers"),
        F.sum("total_trips").alias("total_trips"),
        try_divide(F.sum("distance_sum"), F.sum("distances")).alias("avg_distance"),
    ]


def to_analyst_trips(staged: DataFrame) -> DataFrame:
    """Add the pickup date and time bin, and drop exact coordinates, which analysts may not see."""
    return drop_coordinates(with_pickup_date(with_time_bin(staged)))


def compute_daily_metrics(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate metrics by ``extra_keys`` and the existing ``pickup_date`` and ``time_bin``."""
    return trips.groupBy(*extra_keys, *DATE_BIN_KEY).agg(*metric_aggs())


def update_daily_sums(daily_sums: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge new trips into the daily metrics and sums, flagging affected rows as ``is_changed``."""
    new_sums = (
        to_analyst_trips(staged)
        .groupBy(*DATE_BIN_KEY)
        .agg(*sums(), lit(True).alias("is_new"))
    )
    return (
        daily_sums.unionByName(new_sums, allowMissingColumns=True)
        .groupBy(*DATE_BIN_KEY)
        .agg(
            *metric_aggs_from_sums(),
            *(F.sum(name).alias(name) for name in MEAN_COMPONENT_COLS),
            (count("is_new") > 0).alias("is_changed"),
        )
    )


def report_sort_keys() -> list[Column]:
    """Return the report sort keys: date (nulls first), then time bin from morning to night."""
    return [asc_nulls_first("pickup_date"), time_bin_rank("time_bin")]


def sort_for_report(metrics: DataFrame) -> DataFrame:
    """Sort metrics globally by date and time bin."""
    return metrics.orderBy(report_sort_keys())


def build_monthly_tables(staged: DataFrame) -> DataFrame:
    """Build each source month's analyst table, with rows numbered and sorted in report order."""
    row_order = row_number().over(
        Window.partitionBy(MONTH_COL).orderBy(report_sort_keys())
    )
    metrics = compute_daily_metrics(to_analyst_trips(staged), MONTH_COL).withColumn(
        "row_order", row_order
    )
    return metrics.sortWithinPartitions(MONTH_COL, "row_order")


def yearly_measures(staged: DataFrame) -> DataFrame:
    """Aggregate metrics by calendar year of pickup and time bin."""
    year = F.year(PICKUP_COL).alias("pickup_year")
    return with_time_bin(staged).groupBy(year, "time_bin").agg(*metric_aggs())


def rollup_by_calendar(staged: DataFrame) -> DataFrame:
    """Roll up metrics by day, month, year and overall, both per vendor and across vendors.

    Trips are pre-aggregated by day, so only daily sums fan out to the eight groupings.
    """
    pickup_date = col("pickup_date")
    period_starts = {
        "day": pickup_date,
        "month": trunc(pickup_date, "month"),
        "year": trunc(pickup_date, "year"),
        "all": lit(None).cast("date"),
    }
    sums_by_grain = (
        with_pickup_date(staged)
        .filter(pickup_date.isNotNull())
        .groupBy(pickup_date, VENDOR_COL)
        .agg(*sums())
        .withColumns(period_starts)
        .unpivot([VENDOR_COL, *SUM_COLS], list(period_starts), "grain", "period_start")
    )
    period_key = ["grain", "period_start"]
    totals = sums_by_grain.groupingSets(
        [[*period_key, VENDOR_COL], period_key], *period_key, VENDOR_COL
    ).agg(
        (grouping(VENDOR_COL) == 1).alias("all_vendors"),
        struct(metric_aggs_from_sums()).alias("of"),
    )
    return totals.select(*period_key, "all_vendors", VENDOR_COL, "of.*")
