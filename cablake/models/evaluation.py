"""Evaluate the linear fare models. Model tables have one row per month, so they are broadcast."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    dayofmonth,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cablake.functions.clock import next_month
from cablake.functions.values import finite_or_null
from cablake.models.linear import (
    EMPTY_MOMENTS,
    mean_squared_error,
    compute_moments_by_group,
    predicted_fare,
    solve_ridge,
)
from cablake.operators.enrichment import with_time_bin
from cablake.operators.moments import Moments
from cablake.plans.staging import filter_usable
from cablake.schemas import FARE_COL, MONTH_COL, PICKUP_COL, VENDOR_COL
from cablake.sources.tables import create_local_df


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the RMSE of an error column."""
    return sqrt(avg(error * error))


def backtest(staged: DataFrame, models: DataFrame) -> DataFrame:
    """Evaluate each model on the next month's trips, using its mean training fare as the baseline."""
    shifted_models = models.withColumns(
        {"train_month": col(MONTH_COL), MONTH_COL: next_month(MONTH_COL)}
    )
    fare = col(FARE_COL)
    error = fare - predicted_fare()
    unexplained_variance_ratio = try_divide(avg(error * error), var_pop(fare))
    return (
        filter_usable(staged)
        .join(broadcast(shifted_models), MONTH_COL)
        .groupBy("train_month", col(MONTH_COL).alias("test_month"))
        .agg(
            count("*").alias("test_rows"),
            root_mean_square(error).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            when(F.min(fare) < F.max(fare), 1 - unexplained_variance_ratio).alias("r2"),
            root_mean_square(fare - col("mean_fare")).alias("baseline_rmse"),
        )
    )


def residuals_by_segment(staged: DataFrame, models: DataFrame) -> DataFrame:
    """Summarise residuals by vendor and time of day, scoring each trip with its month's model."""
    error = col(FARE_COL) - predicted_fare()
    return (
        with_time_bin(filter_usable(staged))
        .join(broadcast(models), MONTH_COL)
        .groupBy(VENDOR_COL, "time_bin")
        .agg(
            count("*").alias("trips"),
            avg(FARE_COL).alias("avg_fare"),
            avg(predicted_fare()).alias("avg_predicted"),
            avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        )
    )


def quotes_against_rides(
    quotes: DataFrame, matches: DataFrame, leeway: float = 0.2
) -> DataFrame:
    """Compare each model's quotes with the actual fares of the matched rides.

    Quotes use planned distance and duration, so riders see larger errors than a backtest shows.
    A quote counts as close if its absolute error is at most ``leeway`` times the actual fare.
    """
    actual_fare = finite_or_null(FARE_COL)
    error = col("predicted_fare") - actual_fare
    return (
        quotes.filter(col("status") == "priced")
        .join(matches, "request_id", "left")
        .groupBy("model_month")
        .agg(
            count("*").alias("quotes"),
            count(actual_fare).alias("rides"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mae"),
            avg((F.abs(error) <= leeway * actual_fare).cast("int")).alias(
                "close_share"
            ),
        )
    )


def cross_validate(
    staged: DataFrame,
    penalties: Sequence[float] = (0, 0.01, 0.1, 1, 10),
    folds: int = 5,
) -> DataFrame:
    """Compute the cross-validated RMSE of each ridge penalty, assigning folds by day of month.

    Both the fits and their errors are derived from per-fold moments, so a single scan of the trips
    covers all penalties and folds.
    """
    moments_by_fold = compute_moments_by_group(staged, dayofmonth(PICKUP_COL) % folds)
    moments_by_fold = {
        fold: moments for fold, moments in moments_by_fold.items() if moments.rows
    }
    num_trips = sum(moments.rows for moments in moments_by_fold.values())
    rmse_by_penalty = {
        float(penalty): _held_out_rmse(moments_by_fold, penalty)
        for penalty in sorted(penalties)
    }
    best_penalty = min(
        (p for p in rmse_by_penalty if rmse_by_penalty[p] is not None),
        key=rmse_by_penalty.get,
        default=None,
    )
    rows = [
        (penalty, num_trips, rmse, penalty == best_penalty)
        for penalty, rmse in rmse_by_penalty.items()
    ]
    schema = "penalty double, trips bigint, cv_rmse double, is_best boolean"
    return create_local_df(staged.sparkSession, rows, schema)


def _held_out_rmse(
    moments_by_fold: Mapping[int, Moments], penalty: float
) -> float | None:
    squared_error_sum, num_trips = 0.0, 0
    for fold, test_moments in moments_by_fold.items():
        train_moments = sum(
            (
                moments
                for other_fold, moments in moments_by_fold.items()
                if other_fold != fold
            ),
            EMPTY_MOMENTS,
        )
        coefficients = solve_ridge(train_moments, penalty)
        if coefficients is None:
            return None
        squared_error_sum += test_moments.rows * mean_squared_error(
            test_moments, coefficients
        )
        num_trips += test_moments.rows
    return math.sqrt(squared_error_sum / num_trips) if num_trips else None
