"""Shared input helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from cablake.plans.staging import stage
from cablake.sources.deliveries import Delivery, read_archive
from cablake.sources.lake import Lake
from cablake.sources.scratch import create_scratch_dir
from cablake.sources.tables import read_table, table_path


def read_raw_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Read all raw trips in the expected schema, including ``source_month``."""
    return read_table(spark, tables, "cab_trips")


def build_staged_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the raw trips lazily, as part of the caller's query plan."""
    return stage(read_raw_trips(spark, tables))


def read_delivery(
    spark: SparkSession, tables: str, table_name: str = "cab_trips"
) -> Delivery:
    """Read a table as a delivery of monthly files."""
    return read_archive(spark, table_path(tables, table_name), table_name)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the scratch directory."""
    return Lake(spark, create_scratch_dir(spark, "lake").uri)
