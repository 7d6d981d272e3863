"""Validate, deduplicate and apply vendor corrections to individual staged trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from cablake.functions.clock import parse_timestamp
from cablake.functions.geo import has_valid_coordinates
from cablake.functions.values import finite_or_null, is_true
from cablake.operators.joins import Lookup
from cablake.plans.staging import clean
from cablake.schemas import (
    COORDINATE_COLS,
    MONTH_COL,
    PICKUP_COL,
    RAW_END_COLS,
    RAW_START_COLS,
    VENDOR_COL,
)

# Trips have no id, so corrections are matched on this natural key of staged columns.
TRIP_KEY = (MONTH_COL, VENDOR_COL, PICKUP_COL, *COORDINATE_COLS)
# When a trip has several corrections, the last one in this sort order takes effect.
PRECEDENCE = ("issued_at", "correction_id")
PUT, VOID = "put", "void"


def is_valid_correction() -> Column:
    """Return whether a raw correction passes validation."""
    return _rejection_reason().isNull()


def stage_corrections(raw_corrections: DataFrame) -> DataFrame:
    """Keep valid corrections and clean their trip columns using the staging rules."""
    return clean(raw_corrections.filter(is_valid_correction()))


def get_rejected_corrections(raw_corrections: DataFrame) -> DataFrame:
    """Return the raw corrections that fail validation, with a rejection ``reason``."""
    return raw_corrections.withColumn("reason", _rejection_reason()).filter(
        isnotnull("reason")
    )


def _rejection_reason() -> Column:
    return (
        when(~is_true(col("change_kind").isin(PUT, VOID)), "unknown_kind")
        .when(isnull(VENDOR_COL), "no_vendor")
        .when(parse_timestamp("Trip_Pickup_DateTime").isNull(), "no_pickup_time")
        .when(
            ~is_true(has_valid_coordinates(RAW_START_COLS, RAW_END_COLS)),
            "bad_coordinates",
        )
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest accepted correction for each trip, breaking ties by the highest id.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    payload_cols = [
        name for name in corrections.columns if name not in (*TRIP_KEY, *PRECEDENCE)
    ]
    latest_record = F.max(struct(*PRECEDENCE, *payload_cols)).alias("last")
    latest_df = corrections.groupBy(*TRIP_KEY).agg(latest_record)
    return latest_df.select(*TRIP_KEY, "last.*").select(corrections.columns)


def apply(staged: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Delete all staged rows that match a correction, then insert one row for each put (upsert).

    ``correction_id`` identifies the put that wrote a row. The operation is idempotent.
    """
    correction_keys = Lookup(latest_corrections.select(*TRIP_KEY))
    unchanged_df = correction_keys.join_to(staged, TRIP_KEY, "left_anti").select(
        staged.columns
    )
    upserts = latest_corrections.filter(col("change_kind") == PUT).drop(
        "issued_at", "change_kind"
    )
    return unchanged_df.unionByName(upserts, allowMissingColumns=True)


def summarize_impact(staged: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Summarize how `apply` would change trip counts and finite totals per month and vendor.

    Corrections are counted by outcome; ``idle_voids`` counts voids that match no staged trip.
    """
    total = finite_or_null("total_amt")
    matched_df = Lookup(latest_corrections.select(*TRIP_KEY)).join_to(
        staged, TRIP_KEY, "left_semi"
    )
    existing_totals = matched_df.groupBy(*TRIP_KEY).agg(
        count("*").alias("stored_trips"), F.sum(total).alias("stored_total")
    )
    is_put = col("change_kind") == PUT
    is_matched = isnotnull("stored_trips")
    revenue_delta = zeroifnull(when(is_put, total)) - zeroifnull("stored_total")
    return (
        latest_corrections.join(existing_totals, list(TRIP_KEY), "left")
        .groupBy(MONTH_COL, VENDOR_COL)
        .agg(
            count_if(is_put & is_matched).alias("amendments"),
            count_if(is_put & ~is_matched).alias("additions"),
            count_if(~is_put & is_matched).alias("removals"),
            count_if(~is_put & ~is_matched).alias("idle_voids"),
            (count_if(is_put) - zeroifnull(F.sum("stored_trips"))).alias(
                "trips_change"
            ),
            F.sum(revenue_delta).alias("takings_change"),
        )
    )
