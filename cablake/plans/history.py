"""Consolidate multiple deliveries into a single trip history."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cablake.operators import cleaning
from cablake.operators.spatial import PolygonIndex
from cablake.plans.staging import clean_values
from cablake.schemas import (
    DROPOFF_COL,
    END_COLS,
    FLOAT,
    HISTORY_SCHEMA,
    INT,
    MONTH_COL,
    PICKUP_COL,
    START_COLS,
    VENDOR_COL,
    ZONE_TRIP_SCHEMA,
)

# Maps the zone schema's payment codes to staged payment types.
PAYMENT_CODES = {1: "CREDIT", 2: "CASH", 3: "NO CHARGE", 4: "DISPUTE", 5: "CHÈQUE"}
# Maps the zone schema's column names to staged column names, where they differ.
ZONE_COLUMN_MAPPING = {
    "vendor_code": VENDOR_COL,
    "pickup_at": PICKUP_COL,
    "dropoff_at": DROPOFF_COL,
    "fare_amount": "fare_amt",
    "tip_amount": "tip_amt",
    "tolls_amount": "tolls_amt",
    "total_amount": "total_amt",
}


def unify_schemas(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate each delivery, conform it to the common history schema and union the results.

    The source schema is detected from the columns: coordinate-based (with numbers either typed or
    stored as strings) or zone-based. Rows are never filtered by pickup or dropoff location.
    """
    normalized_dfs = []
    for name, df in deliveries.items():
        normalize = (
            _normalize_zone_trips if "pickup_zone_id" in df.columns else clean_values
        )
        normalized_dfs.append(
            normalize(cleaning.deduplicate(df))
            .withColumnsRenamed({PICKUP_COL: "pickup_at", DROPOFF_COL: "dropoff_at"})
            .withColumn("delivery", lit(name))
            .select(HISTORY_SCHEMA.names)
        )
    return reduce(DataFrame.unionByName, normalized_dfs)


def _normalize_zone_trips(rows: DataFrame) -> DataFrame:
    payment_types = (
        when(col("payment_code") == code, name) for code, name in PAYMENT_CODES.items()
    )
    return (
        rows.withColumnsRenamed(ZONE_COLUMN_MAPPING)
        .withColumn("payment_type", coalesce(*payment_types))
        .transform(cleaning.fill_defaults, {"tip_amt": 0})
        .transform(
            cleaning.cast_numbers, {"passenger_count": INT, "trip_distance": FLOAT}
        )
        .transform(cleaning.normalize_codes, [VENDOR_COL])
    )


def to_zone_layout(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Convert staged trips to the newer zone schema so zone reports can cover earlier months.

    Pickups or dropoffs outside all zones get a null zone id; unmapped payment types get a null code.
    """
    zone_index = PolygonIndex(zones, "zone_id")
    payment_codes = (
        when(col("payment_type") == name, code) for code, name in PAYMENT_CODES.items()
    )
    return (
        staged.transform(zone_index.locate, START_COLS, "pickup_zone_id")
        .transform(zone_index.locate, END_COLS, "dropoff_zone_id")
        .withColumn("payment_code", coalesce(*payment_codes))
        .withColumnsRenamed(
            {
                staged_col: zone_col
                for zone_col, staged_col in ZONE_COLUMN_MAPPING.items()
            }
        )
        .to(ZONE_TRIP_SCHEMA)
    )


def unique_trips(staged: DataFrame) -> DataFrame:
    """Deduplicate trips across source months by comparing their normalized, staged values.

    ``source_month`` and ``last_month`` are the first and last months in which a trip appears;
    ``copies`` counts its occurrences.
    """
    return staged.groupBy([name for name in staged.columns if name != MONTH_COL]).agg(
        F.min(MONTH_COL).alias(MONTH_COL),
        F.max(MONTH_COL).alias("last_month"),
        count("*").alias("copies"),
    )
