"""Monitor correlations and distribution drift in the fare and its features."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    try_divide,
)

from cablake.functions.clock import month_of, month_start
from cablake.functions.values import is_finite, is_true
from cablake.models.linear import EMPTY_MOMENTS, compute_moments_by_group
from cablake.operators.ordered import with_running_totals
from cablake.plans.staging import is_plausible
from cablake.schemas import FEATURE_AND_FARE_COLS, MONTH_COL
from cablake.sources.tables import create_local_df


def correlations(staged: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the measures, for usable and for plausible trips."""
    moments_by_plausibility = compute_moments_by_group(staged, is_true(is_plausible()))
    populations = {
        "usable": sum(moments_by_plausibility.values(), EMPTY_MOMENTS),
        "plausible": moments_by_plausibility.get(True, EMPTY_MOMENTS),
    }
    rows = [
        (
            name,
            *pair,
            moments.rows,
            moments.correlation(*map(FEATURE_AND_FARE_COLS.index, pair)),
        )
        for name, moments in populations.items()
        for pair in combinations(sorted(FEATURE_AND_FARE_COLS), 2)
    ]
    schema = "population string, column_a string, column_b string, trips bigint, correlation double"
    return create_local_df(staged.sparkSession, rows, schema)


def monthly_drift(staged: DataFrame) -> DataFrame:
    """Compute each measure's exact Kolmogorov-Smirnov distance from the previous calendar month.

    Each distinct value is counted once and used in two comparisons: as current for its own month
    and as previous for the next. The distance is the largest gap between the two empirical CDFs.
    """
    # Encode months and measures as small numbers, which sort much faster than strings.
    unpivoted_values = posexplode(array(*FEATURE_AND_FARE_COLS)).alias(
        "measure", "value"
    )
    value_counts = (
        staged.withColumn("first_day", month_start(MONTH_COL))
        .select("first_day", unpivoted_values)
        .filter(is_finite("value"))
        .groupBy("first_day", "measure", "value")
        .count()
    )
    comparison_counts = value_counts.withColumn("age", explode(lit([0, 1]))).select(
        add_months("first_day", col("age")).alias("first_day"),
        "measure",
        "value",
        (col("count") * (1 - col("age"))).alias("current"),
        (col("count") * col("age")).alias("previous"),
    )
    current_cdf, previous_cdf = (
        try_divide(f"{period}_so_far", f"{period}_total")
        for period in ("current", "previous")
    )
    distances = (
        with_running_totals(
            comparison_counts,
            ["first_day", "measure"],
            "value",
            ["current", "previous"],
        )
        .groupBy("first_day", "measure")
        .agg(
            F.max("current_total").alias("value_count"),
            F.max("previous_total").alias("previous_count"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("drift"),
        )
    )
    return distances.filter(isnotnull("drift")).select(
        month_of("first_day").alias(MONTH_COL),
        get(lit(list(FEATURE_AND_FARE_COLS)), "measure").alias("measure"),
        "value_count",
        "previous_count",
        "drift",
    )
