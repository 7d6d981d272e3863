"""Data quality checks for issues that remain after staging."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    trunc,
    when,
)

from cablake.functions.clock import (
    date_of,
    month_number,
    month_of,
    month_start,
    seconds_between,
)
from cablake.functions.geo import great_circle_km, is_null_island
from cablake.functions.values import is_true, to_cents
from cablake.operators.ordered import with_overlapping_blocks, top_n_per_group
from cablake.operators.spatial import PolygonIndex
from cablake.plans.staging import is_plausible, filter_on_time
from cablake.schemas import (
    COORDINATE_COLS,
    END_COLS,
    FARE_COL,
    MONTH_COL,
    PICKUP_COL,
    START_COLS,
    VENDOR_COL,
)
from cablake.sources.scratch import materialize

CHARGE_COLS = (FARE_COL, "surcharge", "mta_tax", "tip_amt", "tolls_amt")
MAX_AMOUNT = 1e9


def fault_counts(staged: DataFrame) -> DataFrame:
    """Count trips with implausible values or missing coordinates per month and vendor."""

    def count_implausible(column: str) -> Column:
        return count_if(~is_true(is_plausible([column])))

    return staged.groupBy(MONTH_COL, VENDOR_COL).agg(
        F.count("*").alias("trips"),
        count_implausible(FARE_COL).alias("bad_fare"),
        count_implausible("trip_distance").alias("bad_distance"),
        count_implausible("trip_duration").alias("bad_duration"),
        count_implausible("haversine_distance").alias("bad_haversine"),
        count_if(is_plausible()).alias("plausible_trips"),
        count_if(is_null_island(START_COLS) | is_null_island(END_COLS)).alias(
            "no_position"
        ),
    )


def total_mismatches(staged: DataFrame) -> DataFrame:
    """Return trips whose total differs from the sum of their charges, compared in whole cents."""

    def cents_or_null(column: str) -> Column:
        return when(F.abs(column) <= MAX_AMOUNT, to_cents(column))

    amounts = staged.select(
        MONTH_COL,
        VENDOR_COL,
        PICKUP_COL,
        sum(map(cents_or_null, CHARGE_COLS)).alias("parts_cents"),
        cents_or_null("total_amt").alias("total_cents"),
    )
    difference = col("total_cents") - col("parts_cents")
    return amounts.withColumn("difference_cents", difference).filter(difference != 0)


def resends(staged: DataFrame, within: timedelta = timedelta(seconds=60)) -> DataFrame:
    """Find near-duplicate pickups that closely follow another with the same vendor and coordinates.

    Meters shift the timestamp slightly when they resend a trip. Each window partition holds one
    route's distinct pickup seconds for one day, so it stays small even if routes are heavily skewed.
    """
    if within > timedelta(days=1):
        raise ValueError("resends are looked for within a day at most")
    route_key = [VENDOR_COL, *COORDINATE_COLS]
    pickup_counts = (
        staged.filter(isnotnull(VENDOR_COL) & ~is_null_island(START_COLS))
        .groupBy(*route_key, PICKUP_COL)
        .agg(F.count("*").alias("trips"))
    )
    previous_pickup = lag(PICKUP_COL).over(
        Window.partitionBy(*route_key, "block").orderBy(PICKUP_COL)
    )
    return (
        with_overlapping_blocks(
            pickup_counts, date_of(PICKUP_COL), date_of(col(PICKUP_COL) + within)
        )
        .withColumn("previous_pickup", previous_pickup)
        .withColumn("gap_seconds", seconds_between("previous_pickup", PICKUP_COL))
        .filter(~col("is_lent") & (col("gap_seconds") <= within.total_seconds()))
        .select(*route_key, PICKUP_COL, "previous_pickup", "gap_seconds", "trips")
    )


def swapped_ends(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Find trips with longitude and latitude swapped at either endpoint and return them repaired.

    Swapped coordinates pass the range check and skew averages with distances of thousands of
    kilometres. An endpoint is flagged if it matches no zone as recorded but matches one when swapped.
    """
    zone_index = PolygonIndex(zones, "zone_id")
    endpoints = {"start": START_COLS, "end": END_COLS}
    trips = staged.withColumnRenamed("haversine_distance", "recorded_km")
    # Apply the most selective filter first: very few trips match a zone with their coordinates swapped.
    for endpoint, (lon, lat) in endpoints.items():
        trips = zone_index.locate(trips, (lat, lon), f"{endpoint}_exchanged")
    trips = trips.dropna(
        how="all", subset=[f"{endpoint}_exchanged" for endpoint in endpoints]
    )
    for endpoint, (lon, lat) in endpoints.items():
        is_swapped = isnotnull(f"{endpoint}_exchanged") & isnull("zone_id")
        repaired_cols = {
            lon: when(is_swapped, col(lat)).otherwise(col(lon)),
            lat: when(is_swapped, col(lon)).otherwise(col(lat)),
            f"{endpoint}_swapped": is_swapped,
        }
        trips = zone_index.locate(trips, (lon, lat), "zone_id").withColumns(
            repaired_cols
        )
    flag_cols = [f"{endpoint}_swapped" for endpoint in endpoints]
    repaired_km = great_circle_km(START_COLS, END_COLS).alias("repaired_km")
    return trips.filter(greatest(*flag_cols)).select(
        MONTH_COL,
        VENDOR_COL,
        PICKUP_COL,
        *COORDINATE_COLS,
        *flag_cols,
        "recorded_km",
        repaired_km,
    )


def arrival_delays(staged: DataFrame) -> DataFrame:
    """Count each pickup month's trips by source month, with the cumulative share received."""
    month_window = Window.partitionBy("first_day")
    counts = (
        staged.groupBy(
            trunc(date_of(PICKUP_COL), "month").alias("first_day"), MONTH_COL
        )
        .agg(F.count("*").alias("trips"))
        .filter(isnotnull("first_day"))
    )
    cumulative_trips = F.sum("trips").over(month_window.orderBy(MONTH_COL))
    return counts.select(
        month_of("first_day").alias("pickup_month"),
        MONTH_COL,
        (month_number(month_start(MONTH_COL)) - month_number("first_day")).alias(
            "months_late"
        ),
        "trips",
        (cumulative_trips / F.sum("trips").over(month_window)).alias("share_arrived"),
    )


def longest_silences(staged: DataFrame, count: int = 10) -> DataFrame:
    """Return each vendor's longest gaps between consecutive pickups, which may indicate outages.

    To avoid sorting a vendor's full history in one task, intraday gaps are computed from each day's
    distinct pickup seconds, and gaps across days from each day's first and last pickup.
    """
    trips = filter_on_time(staged.filter(isnotnull(VENDOR_COL)))
    pickup_times = materialize(trips.select(VENDOR_COL, PICKUP_COL).distinct())
    daily_bounds = pickup_times.groupBy(VENDOR_COL, date_of(PICKUP_COL)).agg(
        F.min(PICKUP_COL).alias("first"), F.max(PICKUP_COL).alias("last")
    )
    intraday_window = Window.partitionBy(VENDOR_COL, date_of(PICKUP_COL)).orderBy(
        PICKUP_COL
    )
    cross_day_window = Window.partitionBy(VENDOR_COL).orderBy("first")
    gaps = (
        pickup_times.select(
            VENDOR_COL, lag(PICKUP_COL).over(intraday_window), PICKUP_COL
        )
        .union(
            daily_bounds.select(VENDOR_COL, lag("last").over(cross_day_window), "first")
        )
        .toDF(VENDOR_COL, "gap_start", "gap_end")
        .filter(isnotnull("gap_start"))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )
    longest_gaps = top_n_per_group(
        gaps, [VENDOR_COL], [desc("gap_seconds"), "gap_start"], count, "gap_rank"
    )
    return longest_gaps.select(
        VENDOR_COL, "gap_rank", "gap_start", "gap_end", "gap_seconds"
    )
