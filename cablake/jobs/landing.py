"""Raw layer ingestion: deliveries that pass schema validation are stored unchanged."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from cablake.operators.schema_check import (
    DIFFERENCE_SCHEMA,
    SchemaDifference,
    SchemaMismatchError,
    compare_schemas,
)
from cablake.schemas import MONTH_COL, STRING, build_schema
from cablake.sources.deliveries import Delivery
from cablake.sources.lake import Lake
from cablake.sources.tables import create_local_df

log = logging.getLogger(__name__)


def find_schema_differences(delivery: Delivery) -> list[SchemaDifference]:
    """Return the distinct differences between the delivery's files and the expected schema."""
    differences = (
        diff for schema in delivery.schemas() for diff in compare_schemas(schema)
    )
    return list(dict.fromkeys(differences))


def land(lake: Lake, delivery: Delivery) -> None:
    """Overwrite the delivery's raw partitions, or raise before writing on a schema mismatch."""
    if differences := find_schema_differences(delivery):
        raise SchemaMismatchError(differences)
    lake.raw.replace(delivery.rows, delivery.months)
    log.info("landed %s from %s", ", ".join(delivery.months), delivery.name)


def land_each(
    lake: Lake, deliveries: Sequence[Delivery]
) -> dict[str, SchemaMismatchError]:
    """Land deliveries in order, skipping rejected ones. Return schema errors by delivery name."""
    schema_errors = {}
    for delivery in deliveries:
        try:
            land(lake, delivery)
        except SchemaMismatchError as error:
            log.warning("refused %s: %s", delivery.name, error)
            schema_errors[delivery.name] = error
    return schema_errors


def raise_schema_errors(schema_errors: Mapping[str, SchemaMismatchError]) -> None:
    """Raise the schema errors, if any, as a single ``ExceptionGroup``."""
    if schema_errors:
        raise ExceptionGroup(
            f"refused {', '.join(schema_errors)}", list(schema_errors.values())
        )


def land_with_row_counts(lake: Lake, deliveries: Sequence[Delivery]) -> DataFrame:
    """Land the deliveries and return source and landed row counts for each monthly file."""
    landed_months = lake.raw.months()
    schema_errors = land_each(lake, deliveries)
    landed_months += [
        month for d in deliveries if d.name not in schema_errors for month in d.months
    ]
    source_counts = (
        delivery.rows.groupBy(lit(delivery.name).alias("delivery"), MONTH_COL)
        .agg(count("*").alias("offered_rows"))
        .withColumn("accepted", lit(delivery.name not in schema_errors))
        for delivery in deliveries
    )
    landed_counts = lake.raw.read().groupBy(MONTH_COL).count()
    # Don't attribute another delivery's rows for the same month to a rejected file.
    is_attributable = col("accepted") | ~col(MONTH_COL).isin(landed_months)
    landed_rows = zeroifnull(when(is_attributable, col("count")))
    return (
        reduce(DataFrame.unionByName, source_counts)
        .join(landed_counts, MONTH_COL, "left")
        .select(
            "delivery",
            MONTH_COL,
            "offered_rows",
            "accepted",
            landed_rows.alias("landed_rows"),
        )
    )


def report_schema_mismatches(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Return one row for each delivery column that differs from the expected schema."""
    rows = [
        (d.name, *difference)
        for d in deliveries
        for difference in find_schema_differences(d)
    ]
    return create_local_df(
        spark, rows, build_schema(build_schema(delivery=STRING), DIFFERENCE_SCHEMA)
    )
