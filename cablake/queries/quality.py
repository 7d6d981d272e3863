"""Data quality queries for raw and staged trips."""

from pyspark.sql import DataFrame, SparkSession

from cablake.jobs.staging import quarantine_months
from cablake.plans import corrections, raw_quality, trip_quality
from cablake.plans.staging import clean
from cablake.queries.inputs import (
    read_delivery,
    create_scratch_lake,
    read_raw_trips,
    build_staged_trips,
)
from cablake.sources.tables import read_table


def staging_row_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each month's raw row count into duplicates, invalid coordinates and staged trips."""
    return raw_quality.row_balance(read_raw_trips(spark, tables))


def quarantine_bad_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine and return the raw rows that staging rejects, with the failing column and reason."""
    lake = create_scratch_lake(spark)
    delivery = read_delivery(spark, tables)
    quarantine_months(lake, delivery.rows, delivery.months)
    return lake.quarantine.read()


def raw_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile raw columns by month: null, NaN and distinct counts, range and maximum string length."""
    return raw_quality.column_profile(read_raw_trips(spark, tables))


def reissue_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize, per vendor, the raw rows that loading the reissued months would keep, remove and add."""
    reissued = read_table(spark, tables, "reissued_trips")
    return raw_quality.reconcile_reissue(read_raw_trips(spark, tables), reissued)


def correction_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize how merging vendor corrections would change each month's trip count and revenue."""
    accepted = corrections.stage_corrections(
        read_table(spark, tables, "trip_corrections")
    )
    return corrections.summarize_impact(
        build_staged_trips(spark, tables), corrections.get_latest_corrections(accepted)
    )


def implausible_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count staged trips whose values would distort averages and models, per month and vendor."""
    return trip_quality.fault_counts(build_staged_trips(spark, tables))


def fare_total_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Return trips whose total differs from the sum of the fare and extra charges."""
    return trip_quality.total_mismatches(build_staged_trips(spark, tables))


def resent_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Find near-duplicate trips that a meter likely resent with a timestamp up to a minute later."""
    return trip_quality.resends(build_staged_trips(spark, tables))


def repair_swapped_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Find trips with swapped longitude and latitude and return them with repaired coordinates."""
    zones = read_table(spark, tables, "city_zones")
    return trip_quality.swapped_ends(build_staged_trips(spark, tables), zones)


def late_trips_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Count each pickup month's trips by source month, with completeness after each delivery."""
    return trip_quality.arrival_delays(build_staged_trips(spark, tables))


def vendor_reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vendor's ten longest gaps between pickups."""
    # Duplicates do not affect gaps, so skip deduplication to avoid a shuffle.
    return trip_quality.longest_silences(clean(read_raw_trips(spark, tables)))
