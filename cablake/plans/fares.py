"""Fare and payment analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    exp,
    floor,
    isnotnull,
    lag,
    log,
    pmod,
    rank,
    when,
    xxhash64,
)

from cablake.functions.clock import next_month
from cablake.functions.values import is_finite
from cablake.operators.enrichment import with_pickup_date, with_time_bin
from cablake.operators.joins import Lookup
from cablake.operators.ordered import exact_percentiles
from cablake.plans.staging import filter_on_time, filter_plausible
from cablake.schemas import FARE_COL, MONTH_COL, PICKUP_COL, VENDOR_COL
from cablake.sources.scratch import materialize

SALTS_PER_DAY = 64


def payment_mix(staged: DataFrame) -> DataFrame:
    """Aggregate paid trips, fare revenue and tips by month and payment type."""
    paid_trips = staged.filter(
        is_finite(FARE_COL) & (col(FARE_COL) > 0) & is_finite("tip_amt")
    )
    trip_count = F.count("*")
    fare_sum = F.sum(FARE_COL)
    tip_sum = F.sum("tip_amt")
    return paid_trips.groupBy(MONTH_COL, "payment_type").agg(
        trip_count.alias("trips"),
        (trip_count / F.sum(trip_count).over(Window.partitionBy(MONTH_COL))).alias(
            "trip_share"
        ),
        fare_sum.alias("fare_sum"),
        tip_sum.alias("tip_sum"),
        (tip_sum / fare_sum).alias("tip_rate"),
        (count_if(col("tip_amt") > 0) / trip_count).alias("tipped_share"),
    )


def percentiles_by_distance(staged: DataFrame) -> DataFrame:
    """Compute exact fare percentiles and median duration of plausible trips by mile and time bin."""
    percentile_specs = {
        f"fare_p{percent}": (FARE_COL, percent) for percent in (10, 50, 90, 99)
    }
    percentile_specs["duration_p50"] = ("trip_duration", 50)
    mile_band = floor("trip_distance").cast("int")
    trips = with_time_bin(filter_plausible(staged)).withColumn("mile_band", mile_band)
    return exact_percentiles(
        trips, ["mile_band", "time_bin"], percentile_specs, count_as="trips"
    )


def price_index(staged: DataFrame, tariff_step: float = 0.03) -> DataFrame:
    """Compute a like-for-like, month-over-month price index to detect tariff changes.

    The average fare also varies with distance and duration, so plausible trips are compared within
    half-mile, five-minute buckets. ``price_ratio`` is the trip-weighted geometric mean. A deviation
    from 1 of more than ``tariff_step`` marks a tariff change, which makes earlier models stale.
    """
    bucket_cols = {
        "half_miles": floor(col("trip_distance") * 2),
        "five_minutes": floor(col("trip_duration") / 5),
    }
    bucket_window = Window.partitionBy(*bucket_cols).orderBy(MONTH_COL)
    is_consecutive_month = next_month(lag(MONTH_COL).over(bucket_window)) == col(
        MONTH_COL
    )
    log_fare_delta = col("log_fare") - lag("log_fare").over(bucket_window)
    price_ratio = exp(F.sum(col("trips") * col("rise")) / F.sum("trips"))
    return (
        filter_on_time(filter_plausible(staged))
        .withColumns(bucket_cols)
        .groupBy(MONTH_COL, *bucket_cols)
        .agg(F.count("*").alias("trips"), avg(log(FARE_COL)).alias("log_fare"))
        .withColumn("rise", when(is_consecutive_month, log_fare_delta))
        .filter(isnotnull("rise"))
        .groupBy(MONTH_COL)
        .agg(
            F.sum("trips").alias("compared_trips"),
            price_ratio.alias("price_ratio"),
            (F.abs(price_ratio - 1) > tariff_step).alias("is_tariff_change"),
        )
    )


def dearest_trips(staged: DataFrame, count: int = 3) -> DataFrame:
    """Return each date's highest-fare trips up to rank ``count``; equal fares share a rank.

    Ranking takes two stages to avoid skew, even when most of a day's trips share a flat fare: trips
    are pruned within salted partitions, then the candidates are ranked using counts per fare.
    """
    fare_key = ["pickup_date", FARE_COL]
    fare_desc = desc(FARE_COL)
    output_cols = [VENDOR_COL, PICKUP_COL, "trip_distance", "trip_duration", FARE_COL]
    salted_window = Window.partitionBy(
        "pickup_date", pmod(xxhash64(*output_cols), SALTS_PER_DAY)
    )
    candidates = materialize(
        with_pickup_date(staged.filter(is_finite(FARE_COL)).select(output_cols))
        .withColumn("rank", rank().over(salted_window.orderBy(fare_desc)))
        .filter(col("rank") <= count)
    )
    trip_count = F.count("*")
    higher_fare_count = (
        F.sum(trip_count).over(Window.partitionBy("pickup_date").orderBy(fare_desc))
        - trip_count
    )
    ranks = candidates.groupBy(fare_key).agg(
        (higher_fare_count + 1).cast("int").alias("fare_rank")
    )
    ranked_trips = Lookup(ranks.filter(col("fare_rank") <= count)).join_to(
        candidates, fare_key
    )
    return ranked_trips.select("pickup_date", "fare_rank", *output_cols)
