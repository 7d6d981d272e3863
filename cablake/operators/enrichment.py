"""Columns derived from a trip's timestamps and coordinates. Defaults refer to staged columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cablake.functions.clock import (
    SECOND,
    date_of,
    parse_loose_timestamp,
    time_bin,
    time_slot,
)
from cablake.functions.geo import Point, great_circle_km
from cablake.operators.cleaning import get_string_columns
from cablake.schemas import (
    COORDINATE_COLS,
    DROPOFF_COL,
    END_COLS,
    PICKUP_COL,
    START_COLS,
)


def with_duration(
    trips: DataFrame, pickup: str = PICKUP_COL, dropoff: str = DROPOFF_COL
) -> DataFrame:
    """Add ``trip_duration`` in minutes, from timestamps truncated to seconds. May be negative."""
    pickup_sec, dropoff_sec = (
        time_slot(ts, SECOND) for ts in _timestamp_columns(trips, pickup, dropoff)
    )
    return trips.withColumn("trip_duration", (dropoff_sec - pickup_sec) / 60)


def with_great_circle(
    trips: DataFrame, start: Point = START_COLS, end: Point = END_COLS
) -> DataFrame:
    """Add ``haversine_distance``, the great-circle distance from start to end in kilometres."""
    return trips.withColumn("haversine_distance", great_circle_km(start, end))


def with_time_bin(trips: DataFrame, pickup: str = PICKUP_COL) -> DataFrame:
    """Add ``time_bin``: morning, afternoon, evening or night, based on the pickup hour."""
    return trips.withColumn("time_bin", time_bin(*_timestamp_columns(trips, pickup)))


def with_pickup_date(trips: DataFrame, pickup: str = PICKUP_COL) -> DataFrame:
    """Add ``pickup_date``, the calendar date of the pickup."""
    return trips.withColumn("pickup_date", date_of(*_timestamp_columns(trips, pickup)))


def drop_coordinates(
    trips: DataFrame, columns: Sequence[str] = COORDINATE_COLS
) -> DataFrame:
    """Drop the coordinate columns, ignoring any that are missing."""
    return trips.drop(*columns)


def _timestamp_columns(trips: DataFrame, *names: str) -> list[Column]:
    """Return the named timestamp columns, parsing any that are still strings."""
    string_cols = get_string_columns(trips, names)
    return [
        parse_loose_timestamp(name) if name in string_cols else col(name)
        for name in names
    ]
