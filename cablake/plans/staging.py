"""Transform raw rows into staged trips, and provide trip filters for downstream plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, trunc

from cablake.functions.clock import date_of, month_start
from cablake.operators import cleaning, enrichment
from cablake.operators.filters import filter_without_pushdown
from cablake.schemas import FARE_COL, FEATURE_AND_FARE_COLS, MONTH_COL, PICKUP_COL

# Upper bounds for a plausible trip's fare, distance (miles), duration (minutes) and haversine distance (km).
PLAUSIBLE_LIMITS = {
    FARE_COL: 500,
    "trip_distance": 100,
    "trip_duration": 180,
    "haversine_distance": 100,
}


def stage(raw: DataFrame) -> DataFrame:
    """Deduplicate, clean and cast raw rows, dropping those with invalid coordinates.

    Deduplication runs before cleaning and within each source month, so rows that differ only in
    spelling, or that were delivered in two different months, are all kept.
    """
    return clean(cleaning.deduplicate(raw))


def clean(raw: DataFrame) -> DataFrame:
    """Apply the row-level staging steps to a batch or streaming DataFrame, preserving extra columns."""
    trips = (
        raw.transform(cleaning.keep_on_globe)
        .transform(clean_values)
        .transform(enrichment.with_duration)
        .transform(enrichment.with_great_circle)
    )
    # Move the month column last to match the partition column's position in stored tables.
    return trips.select(sorted(trips.columns, key=lambda name: name == MONTH_COL))


def clean_values(raw: DataFrame) -> DataFrame:
    """Fill defaults, cast types, and normalize codes and column names without dropping rows."""
    return (
        raw.transform(cleaning.fill_defaults)
        .transform(cleaning.cast_numbers)
        .transform(cleaning.normalize_codes)
        .transform(cleaning.parse_times)
        .transform(cleaning.normalize_headers)
    )


def is_usable() -> Column:
    """Check that the features and fare are all finite, as required for model training."""
    return expr(
        " AND ".join(f"abs({name}) < double('inf')" for name in FEATURE_AND_FARE_COLS)
    )


def is_plausible(columns: Sequence[str] = FEATURE_AND_FARE_COLS) -> Column:
    """Check that each of ``columns`` is positive and within its ``PLAUSIBLE_LIMITS`` bound."""
    return expr(
        " AND ".join(f"{c} > 0 AND {c} <= {PLAUSIBLE_LIMITS[c]}" for c in columns)
    )


def filter_usable(staged: DataFrame) -> DataFrame:
    """Keep trips that are usable for model training."""
    return filter_without_pushdown(staged, is_usable())


def filter_plausible(staged: DataFrame) -> DataFrame:
    """Keep trips whose fare, distances and duration are all within plausible ranges."""
    return filter_without_pushdown(staged, is_plausible())


def filter_on_time(staged: DataFrame) -> DataFrame:
    """Keep trips picked up in their source month, excluding late-arriving and misdated records."""
    return filter_without_pushdown(
        staged, trunc(date_of(PICKUP_COL), "month") == month_start(MONTH_COL)
    )
