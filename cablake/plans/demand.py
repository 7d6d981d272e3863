"""Demand time series. Windows run over calendar or per-second aggregates, never over trip rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    date_add,
    explode,
    greatest,
    hour,
    isnotnull,
    lag,
    last_day,
    least,
    lit,
    max_by,
    median,
    posexplode,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
    year,
    zeroifnull,
)

from cablake.functions.clock import (
    SECOND,
    SECONDS_PER_DAY,
    TIME_BINS,
    date_of,
    month_start,
    seconds_between,
)
from cablake.functions.values import finite_or_null
from cablake.operators.enrichment import with_pickup_date
from cablake.operators.filters import filter_without_pushdown
from cablake.operators.ordered import with_overlapping_blocks
from cablake.plans.analyst import DATE_BIN_KEY, to_analyst_trips
from cablake.plans.staging import is_plausible, filter_plausible
from cablake.schemas import DROPOFF_COL, FARE_COL, PICKUP_COL
from cablake.sources.tables import create_local_df

KM_PER_MILE = 1.609344


def dates_in_months(spark: SparkSession, months: Sequence[str]) -> DataFrame:
    """Build a date spine with every ``pickup_date`` in the given months."""
    return _expand_date_ranges(spark, [(month, month) for month in months])


def dates_spanning(spark: SparkSession, months: Sequence[str]) -> DataFrame:
    """Build a continuous ``pickup_date`` spine from the earliest month through the latest."""
    return _expand_date_ranges(spark, [(min(months), max(months))] if months else [])


def _expand_date_ranges(
    spark: SparkSession, month_ranges: Sequence[tuple[str, str]]
) -> DataFrame:
    dates = explode(sequence(month_start("first"), last_day(month_start("last"))))
    return create_local_df(spark, month_ranges, "first string, last string").select(
        dates.alias("pickup_date")
    )


def trips_per_bin(staged: DataFrame, dates: DataFrame) -> DataFrame:
    """Count ``trips`` in all four time bins of each date in ``dates``, zero-filling empty bins."""
    counts = to_analyst_trips(staged).groupBy(*DATE_BIN_KEY).count()
    bins = dates.withColumn("time_bin", explode(lit(list(TIME_BINS))))
    return bins.join(counts, list(DATE_BIN_KEY), "left").select(
        *DATE_BIN_KEY, zeroifnull("count").alias("trips")
    )


def week_profile(staged: DataFrame) -> DataFrame:
    """Summarize plausible trips' volume, fares, speed and detour by weekday (Monday is 1) and hour."""
    total_miles = F.sum("trip_distance")
    return (
        filter_plausible(staged)
        .groupBy(
            (weekday(PICKUP_COL) + 1).alias("weekday"),
            hour(PICKUP_COL).alias("pickup_hour"),
        )
        .agg(
            count("*").alias("trips"),
            avg(FARE_COL).alias("avg_fare"),
            (60 * total_miles / F.sum("trip_duration")).alias("speed_mph"),
            (F.sum(FARE_COL) / total_miles).alias("fare_per_mile"),
            (KM_PER_MILE * total_miles / F.sum("haversine_distance")).alias(
                "detour_ratio"
            ),
        )
    )


def trend(staged: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute daily trips and fares with rolling 7-day, week-over-week and year-to-date metrics.

    ``dates`` must be consecutive.
    """
    totals = (
        with_pickup_date(staged)
        .groupBy("pickup_date")
        .agg(
            count("*").alias("trips"), F.sum(finite_or_null(FARE_COL)).alias("fare_sum")
        )
    )
    daily_df = dates.join(totals, "pickup_date", "left").fillna(0)
    year_blocks = with_overlapping_blocks(
        daily_df, year("pickup_date"), year(date_add("pickup_date", 7))
    )
    year_window = Window.partitionBy("block").orderBy("pickup_date")
    current_year_fares = when(~col("is_lent"), col("fare_sum"))
    trend_cols = {
        "trips_7d_avg": avg("trips").over(year_window.rowsBetween(-6, 0)),
        "week_ratio": try_divide("trips", lag("trips", 7).over(year_window)),
        "fare_year_to_date": F.sum(current_year_fares).over(year_window),
    }
    return (
        year_blocks.withColumns(trend_cols)
        .filter(~col("is_lent"))
        .drop("block", "is_lent")
    )


def unusual_bins(staged: DataFrame, dates: DataFrame, factor: float = 2) -> DataFrame:
    """Find dates and time bins with outlier trip counts.

    An outlier is at least ``factor`` times above or below the median for its weekday and time bin.
    """
    baseline_window = Window.partitionBy(weekday("pickup_date"), "time_bin")
    trips = col("trips")
    baseline = col("usual_trips")
    direction = when(trips >= baseline * factor, "high").when(
        trips * factor <= baseline, "low"
    )
    return (
        trips_per_bin(staged, dates)
        .withColumn("usual_trips", median("trips").over(baseline_window))
        .withColumn("direction", direction)
        .filter((baseline > 0) & isnotnull("direction"))
    )


def daily_peaks(staged: DataFrame) -> DataFrame:
    """Compute each date's peak trip concurrency, its first occurrence and total occupied seconds.

    Uses a sweep line: trips are split at midnight into +1 and -1 events. These are summed per
    second before the shuffle, so a day's running count has at most 86,401 rows at any trip volume.
    """
    second, delta = col("second"), col("change")
    midnight = col("service_date").cast("timestamp_ntz")
    start_second = greatest(seconds_between(midnight, PICKUP_COL), lit(0))
    end_second = least(seconds_between(midnight, DROPOFF_COL), lit(SECONDS_PER_DAY))
    # A trip of plausible duration spans at most two dates. The dropoff time is exclusive.
    dates = array(date_of(PICKUP_COL), date_of(col(DROPOFF_COL) - SECOND))
    deltas = (
        filter_without_pushdown(staged, is_plausible(["trip_duration"]))
        .select(
            PICKUP_COL,
            DROPOFF_COL,
            explode(array_distinct(dates)).alias("service_date"),
        )
        .select(
            "service_date",
            posexplode(array(start_second, end_second)).alias("is_end", "second"),
        )
        .groupBy("service_date", second)
        .agg(F.sum(1 - 2 * col("is_end")).alias("change"))
    )
    concurrent_trips = F.sum(delta).over(
        Window.partitionBy("service_date").orderBy(second)
    )
    peak_second = max_by(second, struct("under_way", -second))
    return (
        deltas.withColumn("under_way", concurrent_trips)
        .groupBy("service_date")
        .agg(
            F.max("under_way").alias("peak_trips"),
            (midnight + peak_second * SECOND).alias("peak_at"),
            F.sum(-delta * second).alias("occupied_seconds"),
        )
    )
