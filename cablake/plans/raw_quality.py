"""Data quality checks on raw rows, before staging filters or modifies them."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnan,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from cablake.functions.clock import parse_timestamp
from cablake.functions.columns import array_literal
from cablake.functions.geo import COORDINATE_LIMITS, has_valid_coordinates
from cablake.functions.values import finite_or_null, is_missing, is_true, normalize_code
from cablake.schemas import (
    MONTH_COL,
    RAW_END_COLS,
    RAW_EXTRA_CHARGE_COLS,
    RAW_START_COLS,
    RAW_TIME_COLS,
    VENDOR_COL,
)
from cablake.sources.tables import list_source_months


def row_balance(raw: DataFrame) -> DataFrame:
    """Reconcile raw and staged row counts per month, counting the rows staging drops or modifies."""
    is_staged = _passes_coordinate_check()
    has_missing_charge = greatest(*map(is_missing, RAW_EXTRA_CHARGE_COLS))
    has_invalid_time = greatest(
        *(isnotnull(c) & parse_timestamp(c).isNull() for c in RAW_TIME_COLS)
    )
    return (
        _deduplicate_with_counts(raw)
        .groupBy(MONTH_COL)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            count_if(~is_staged).alias("bad_coordinate_rows"),
            count_if(is_staged).alias("staged_rows"),
            count_if(is_staged & has_missing_charge).alias("filled_rows"),
            count_if(is_staged & has_invalid_time).alias("lost_time_rows"),
        )
    )


def bad_coordinate_rows(raw: DataFrame) -> DataFrame:
    """Return distinct raw rows rejected by staging, with the first invalid coordinate and reason."""

    def check_coordinate(name: str, limit: float) -> Column:
        reason = (
            when(isnull(name), "missing")
            .when(isnan(name), "nan")
            .when(F.abs(name) > limit, "out_of_range")
        )
        error = struct(lit(name).alias("bad_column"), reason.alias("reason"))
        return when(reason.isNotNull(), error)

    first_error = coalesce(
        *map(check_coordinate, RAW_START_COLS + RAW_END_COLS, COORDINATE_LIMITS * 2)
    )
    rejected_df = _deduplicate_with_counts(raw.filter(~_passes_coordinate_check()))
    return rejected_df.withColumn("fault", first_error).select(
        *raw.columns, "fault.*", "copies"
    )


def _passes_coordinate_check() -> Column:
    return is_true(has_valid_coordinates(RAW_START_COLS, RAW_END_COLS))


def _deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy(raw.columns).agg(count("*").alias("copies"))


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each column per month: null, NaN and exact distinct counts, range and max length.

    Columns of the same type share a scan. Values are pre-aggregated before the shuffle and then
    partitioned by value, so neither constant nor high-cardinality columns cause skew.
    """
    columns_by_type = defaultdict(list)
    for field in raw.drop(MONTH_COL).schema:
        columns_by_type[field.dataType].append(field.name)
    profiles = (
        _profile(raw, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile(raw: DataFrame, columns: list[str], data_type: DataType) -> DataFrame:
    value, frequency = col("value"), col("count")
    numeric_value = (value if isinstance(data_type, NumericType) else lit(None)).cast(
        "double"
    )
    string_value = value if isinstance(data_type, StringType) else lit(None)
    is_null = isnull(value)
    is_nan = isnan(numeric_value)
    finite_value = finite_or_null(numeric_value)
    return (
        raw.select(MONTH_COL, posexplode(array(columns)).alias("column_name", "value"))
        .groupBy(MONTH_COL, "column_name", value)
        .count()
        .groupBy(MONTH_COL, "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_null, frequency).otherwise(0)).alias("null_count"),
            F.sum(when(is_nan, frequency).otherwise(0)).alias("nan_count"),
            count_if(~(is_null | is_nan)).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max(length(string_value)).alias("max_length"),
        )
        # Resolve column indexes to names last, since indexes are cheaper to shuffle.
        .withColumn("column_name", get(array_literal(columns, "string"), "column_name"))
    )


def reconcile_reissue(current: DataFrame, reissued: DataFrame) -> DataFrame:
    """Count the raw rows a reissue keeps, removes and adds, per reissued month and vendor.

    Duplicates are counted: a row that occurs three times before and once after is reported as one
    kept and two removed.
    """
    replaced_df = current.filter(col(MONTH_COL).isin(list_source_months(reissued)))
    combined_df = replaced_df.withColumn("is_new", lit(False)).unionByName(
        reissued.withColumn("is_new", lit(True))
    )
    row_counts = combined_df.groupBy(reissued.columns).agg(
        count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
    )
    retained_count = least("before", "after")
    return row_counts.groupBy(
        MONTH_COL, normalize_code(VENDOR_COL).alias(VENDOR_COL)
    ).agg(
        F.sum(retained_count).alias("kept_rows"),
        F.sum(col("before") - retained_count).alias("removed_rows"),
        F.sum(col("after") - retained_count).alias("added_rows"),
    )
