"""Approximate aggregates using bounded-size sketches that can be merged across tasks and months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    xxhash64,
)

from cablake.functions.geo import grid_cell
from cablake.functions.values import finite_or_null
from cablake.plans.places import SPOTS
from cablake.schemas import END_COLS, FEATURE_AND_FARE_COLS, MONTH_COL, START_COLS

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# A month's per-task sketches are merged in this many buckets before the final single-task merge.
MERGE_BUCKETS = 256
# 2**15 HyperLogLog buckets give a standard error of 0.6% in 32 KB.
ROUTE_SKETCH_BITS = 15


def quantile_estimates(
    staged: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of finite fares and features, per month and overall (period ``all``)."""

    def build_sketch(column: str) -> Column:
        values = finite_or_null(column).cast("double")
        return kll_sketch_agg_double(values, QUANTILE_SKETCH_SIZE).alias(column)

    merged_sketches = (
        staged.withColumn("portion", spark_partition_id() % MERGE_BUCKETS)
        .groupBy(MONTH_COL, "portion")
        .agg(*map(build_sketch, FEATURE_AND_FARE_COLS))
        .unpivot(MONTH_COL, list(FEATURE_AND_FARE_COLS), "measure", "sketch")
        .withColumn("period", explode(array(MONTH_COL, lit("all"))))
        .groupBy("period", "measure")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
        .filter(col("value_count") > 0)
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percents])
    )
    exploded_estimates = explode(map_from_arrays(lit(list(percents)), estimates))
    return merged_sketches.select(
        "*", exploded_estimates.alias("percent", "estimate")
    ).select("period", "measure", "percent", "value_count", "estimate")


def route_sketches(staged: DataFrame) -> DataFrame:
    """Compute each month's trip count and a HyperLogLog sketch of its routes between spot cells."""
    route_hash = xxhash64(*grid_cell(START_COLS, SPOTS), *grid_cell(END_COLS, SPOTS))
    return staged.groupBy(MONTH_COL).agg(
        count("*").alias("trips"),
        hll_sketch_agg(route_hash, ROUTE_SKETCH_BITS).alias("sketch"),
    )


def route_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct route counts using only the sketches.

    The unpartitioned window processes only one row per month.
    """
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(MONTH_COL))
    return sketches.select(
        MONTH_COL,
        "trips",
        hll_sketch_estimate("sketch").alias("routes_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("routes_so_far"),
    )
