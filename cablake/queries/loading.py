"""Queries that ingest deliveries into a lake and return the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from cablake.jobs import backfill, landing, processing, staging
from cablake.jobs.daily_metrics import DailyMetrics
from cablake.jobs.warehouse import Warehouse
from cablake.models.features import unpack_features
from cablake.plans import analyst, history
from cablake.plans.staging import stage
from cablake.queries.inputs import (
    read_delivery,
    create_scratch_lake,
    build_staged_trips,
)
from cablake.schemas import COEFFICIENT_COLS, FEATURE_AND_FARE_COLS, MONTH_COL
from cablake.sources.deliveries import Delivery
from cablake.sources.lake import Lake
from cablake.sources.scratch import materialize
from cablake.sources.tables import create_local_df, read_table, replace_table

TRIP_TABLES = ("cab_trips", "text_trips", "zone_trips")


def land_raw_months(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each monthly file's schema, ingest the file, and return the raw layer."""
    lake = create_scratch_lake(spark)
    landing.land(lake, read_delivery(spark, tables))
    return lake.raw.read()


def land_refuses_other_layouts(spark: SparkSession, tables: str) -> DataFrame:
    """Report the validation result and ingested row count for the monthly files of all three schemas."""
    return landing.land_with_row_counts(
        create_scratch_lake(spark), _read_all_deliveries(spark, tables)
    )


def schema_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing, extra and reordered columns and type mismatches for each rejected schema."""
    return landing.report_schema_mismatches(spark, _read_all_deliveries(spark, tables))


def stage_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Stage all months of raw data and return the staging layer."""
    return _create_staged_lake(spark, tables).staging.read()


def build_processed_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Process each month and return its feature and analyst row counts and saved model coefficients."""
    lake = _create_staged_lake(spark, tables)
    processing.process_months(lake, lake.staging.months())
    feature_counts = lake.features.read().groupBy(MONTH_COL).count()
    analyst_aggs = count("*").alias("analyst_rows"), F.sum("total_trips").alias(
        "analyst_trips"
    )
    return (
        lake.analyst.read()
        .groupBy(MONTH_COL)
        .agg(*analyst_aggs)
        .join(feature_counts, MONTH_COL, "left")
        .join(lake.models.read(), MONTH_COL, "left")
        .withColumn("feature_rows", zeroifnull("count"))
        .select(
            MONTH_COL,
            "feature_rows",
            *COEFFICIENT_COLS,
            "analyst_rows",
            "analyst_trips",
        )
    )


def analyst_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return each month's analyst metrics by date and time bin, in display order."""
    lake = create_scratch_lake(spark)
    delivery = read_delivery(spark, tables)
    processing.publish_analyst_tables(lake, stage(delivery.rows), delivery.months)
    return lake.analyst.read()


def fare_features(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each month's feature table and return it with the vector unpacked into three columns."""
    lake = create_scratch_lake(spark)
    delivery = read_delivery(spark, tables)
    staged = materialize(stage(delivery.rows).select(MONTH_COL, *FEATURE_AND_FARE_COLS))
    processing.publish_features(lake, staged, delivery.months)
    return unpack_features(lake.features.read())


def fit_fare_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return each month's training row count and saved fare model (null if there is no unique fit)."""
    lake = create_scratch_lake(spark)
    delivery = read_delivery(spark, tables)
    fits = processing.publish_models(lake, stage(delivery.rows), delivery.months)
    row_counts = [(month, fit.training_rows) for month, fit in fits.items()]
    counts_df = create_local_df(
        spark, row_counts, f"{MONTH_COL} string, training_rows bigint"
    )
    return counts_df.join(
        lake.models.read().select(MONTH_COL, *COEFFICIENT_COLS, "rmse"),
        MONTH_COL,
        "left",
    )


def yearly_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the analyst metrics by pickup year and time bin."""
    metrics = analyst.yearly_measures(build_staged_trips(spark, tables))
    return replace_table(create_scratch_lake(spark).reports / "yearly", metrics)


def run_months_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest, stage and process all months, then return a monthly inventory of each lake layer."""
    lake = create_scratch_lake(spark)
    landing.raise_schema_errors(
        backfill.run_months(lake, [read_delivery(spark, tables)]).refusals
    )
    return backfill.build_inventory(lake)


def replace_reissued_months(spark: SparkSession, tables: str) -> DataFrame:
    """Return the analyst tables after a reissue overwrites some month partitions and adds others."""
    lake = create_scratch_lake(spark)
    for table_name in ("cab_trips", "reissued_trips"):
        delivery = read_delivery(spark, tables, table_name)
        landing.land(lake, delivery)
        staging.stage_months(lake, delivery.months)
        processing.publish_analyst_tables(
            lake, lake.staging.read(delivery.months), delivery.months
        )
    return lake.analyst.read().drop("row_order")


def load_trip_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Load the original and reissued trips into the warehouse and return facts joined to dimensions."""
    lake = create_scratch_lake(spark)
    warehouse = Warehouse(lake.warehouse)
    for table_name in ("cab_trips", "reissued_trips"):
        delivery = read_delivery(spark, tables, table_name)
        staging.publish_staged(lake, delivery.rows, delivery.months)
        warehouse.load(lake.staging.read(delivery.months), delivery.months)
    return warehouse.read()


def unify_trip_layouts(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return the deduplicated history of all three schemas, using their common columns."""
    lake = create_scratch_lake(spark)
    processing.publish_history(lake, _read_all_deliveries(spark, tables))
    return lake.history.read()


def trips_in_zone_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Convert staged trips to the newer schema, replacing coordinates with zone IDs."""
    zones = read_table(spark, tables, "city_zones")
    return history.to_zone_layout(build_staged_trips(spark, tables), zones)


def merge_trip_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Merge vendor upserts and deletes into the staged trips and return the corrected table."""
    lake = _create_staged_lake(spark, tables)
    staging.merge_corrections(lake, read_table(spark, tables, "trip_corrections"))
    return lake.corrected.read()


def merge_months_into_daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily metrics for all months, merging the last two incrementally and the last one twice."""
    delivery = read_delivery(spark, tables)
    staged = stage(delivery.rows)
    months = delivery.months
    table = DailyMetrics(create_scratch_lake(spark).daily_metrics)
    for batch_months in (months[:-2], months[-2:-1], months[-1:], months[-1:]):
        table.merge(staged, batch_months)
    return table.read()


def dedupe_across_months(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate staged trips across months, adding first and last source month and occurrence count."""
    return history.unique_trips(build_staged_trips(spark, tables))


def _read_all_deliveries(spark: SparkSession, tables: str) -> list[Delivery]:
    return [read_delivery(spark, tables, table_name) for table_name in TRIP_TABLES]


def _create_staged_lake(spark: SparkSession, tables: str) -> Lake:
    lake = create_scratch_lake(spark)
    delivery = read_delivery(spark, tables)
    staging.publish_staged(lake, delivery.rows, delivery.months)
    return lake
