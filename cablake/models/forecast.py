"""Forecast trip counts by date and time of day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, median, weekday, when

from cablake.functions.clock import month_of
from cablake.plans.analyst import DATE_BIN_KEY
from cablake.plans.demand import dates_in_months, trips_per_bin
from cablake.plans.staging import filter_on_time


def latest_month_forecast(staged: DataFrame, months: Sequence[str]) -> DataFrame:
    """Forecast the latest of the delivered ``months`` from the others, alongside actual counts.

    The forecast is the historical median for the same weekday and time of day, which is robust to
    outliers such as storms, festivals and outages. Months that were never delivered are excluded
    rather than treated as zero demand.
    """
    is_latest = month_of("pickup_date") == max(months, default=None)
    seasonal_window = Window.partitionBy(weekday("pickup_date"), "time_bin")
    historical_median = median(when(~is_latest, col("trips"))).over(seasonal_window)
    return (
        trips_per_bin(
            filter_on_time(staged), dates_in_months(staged.sparkSession, months)
        )
        .withColumn("forecast_trips", coalesce(historical_median, lit(0.0)))
        .filter(is_latest)
        .select(*DATE_BIN_KEY, col("trips").alias("actual_trips"), "forecast_trips")
    )
