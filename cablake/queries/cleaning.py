"""Queries that demonstrate individual cleaning and enrichment steps on raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cablake.operators import cleaning, enrichment
from cablake.plans.analyst import to_analyst_trips
from cablake.queries.inputs import read_raw_trips, build_staged_trips
from cablake.schemas import MONTH_COL, RAW_END_COLS, RAW_START_COLS, RAW_TIME_COLS
from cablake.sources.tables import read_table


def remove_repeated_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate raw rows within each source month."""
    return cleaning.deduplicate(read_raw_trips(spark, tables))


def fill_missing_extras(spark: SparkSession, tables: str) -> DataFrame:
    """Fill missing extra charges in raw rows with 0, preserving nulls in the numeric rate code and flag."""
    return cleaning.fill_defaults(read_raw_trips(spark, tables))


def fill_text_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Fill missing extra charges, rate codes and store-and-forward flags in text-schema rows."""
    return cleaning.fill_defaults(read_table(spark, tables, "text_trips"))


def narrow_trip_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Downcast raw passenger counts and distances to 32 bits. Counts that overflow become null."""
    return cleaning.cast_numbers(read_raw_trips(spark, tables))


def cast_text_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Cast text-schema passenger counts and distances to numbers, keeping the original strings."""
    text_trips = read_table(spark, tables, "text_trips").select(
        MONTH_COL,
        col("Trip_Pickup_DateTime").alias("pickup_text"),
        col("Passenger_Count").alias("passenger_text"),
        col("Trip_Distance").alias("distance_text"),
        "Passenger_Count",
        "Trip_Distance",
    )
    return cleaning.normalize_headers(cleaning.cast_numbers(text_trips))


def normalize_trip_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize vendor and payment type codes in raw rows."""
    return cleaning.normalize_codes(read_raw_trips(spark, tables))


def parse_trip_times(spark: SparkSession, tables: str) -> DataFrame:
    """Parse raw pickup and dropoff timestamps (null if malformed) and add the duration in minutes."""
    timestamps = cleaning.parse_times(
        read_raw_trips(spark, tables).select(MONTH_COL, *RAW_TIME_COLS)
    )
    return enrichment.with_duration(cleaning.normalize_headers(timestamps))


def measure_located_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Return the endpoints and great-circle distance in km of each raw row with valid coordinates."""
    coords = cleaning.keep_on_globe(
        read_raw_trips(spark, tables).select(MONTH_COL, *RAW_START_COLS, *RAW_END_COLS)
    )
    return enrichment.with_great_circle(cleaning.normalize_headers(coords))


def time_bins_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the date and time bin from raw pickup strings, accepting more formats than staging."""
    pickup_text = col("Trip_Pickup_DateTime").alias("pickup_text")
    return (
        read_raw_trips(spark, tables)
        .select(MONTH_COL, pickup_text)
        .transform(enrichment.with_pickup_date, "pickup_text")
        .transform(enrichment.with_time_bin, "pickup_text")
    )


def trips_without_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Return staged trips with the pickup date and time bin added and coordinates dropped."""
    return to_analyst_trips(build_staged_trips(spark, tables))
