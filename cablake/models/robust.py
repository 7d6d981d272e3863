"""Linear fare regression with Huber loss, robust to outliers such as meter errors and refunds.

MLlib's Huber regression estimates the threshold where the loss turns linear along with the model.
Here the threshold is a fixed amount of money, so the loss is minimised directly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, posexplode, when

from cablake.models.linear import predicted_fare, solve_ridge, trip_moments
from cablake.operators.moments import Moments, symmetric_matrix
from cablake.plans.staging import filter_usable
from cablake.schemas import (
    COEFFICIENT_COLS,
    DOUBLE,
    FARE_COL,
    FEATURE_COLS,
    FEATURE_AND_FARE_COLS,
    LONG,
    build_schema,
)
from cablake.sources.scratch import materialize
from cablake.sources.tables import create_local_df

ROBUST_FIT_SCHEMA = build_schema(
    training_rows=LONG, **dict.fromkeys(COEFFICIENT_COLS, DOUBLE), mean_loss=DOUBLE
)
# Outlier weights in the Hessian approximation, one per candidate step. 1 is iteratively reweighted
# least squares, which never raises the loss; near 0 it is Newton's method, which converges quickly.
DAMPING_FACTORS = (1.0, 0.1, 0.001)


@dataclass(frozen=True)
class _CandidateFit:
    """Candidate coefficients with their loss, negative gradient (``pull``) and curvature."""

    coefficients: np.ndarray
    mean_loss: float
    pull: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        hessian = self.inlier_curvature + damping * self.outlier_curvature
        scale = np.sqrt(np.diag(hessian))
        scale[scale == 0] = 1
        scaled_step, *_ = np.linalg.lstsq(
            hessian / np.outer(scale, scale), self.pull / scale, 1e-13
        )
        return self.coefficients + scaled_step / scale


def huber_fit(
    staged: DataFrame, knee: float = 1.0, tolerance: float = 1e-6
) -> DataFrame:
    """Fit all usable trips with Huber threshold ``knee`` and return the result as one row.

    Starting from least squares, each iteration evaluates several candidate steps in one scan and
    keeps the best. It stops when the relative improvement in loss falls below ``tolerance``,
    typically after about six iterations.
    """
    spark = staged.sparkSession
    trips = materialize(
        filter_usable(staged).select(
            [col(c).cast("double") for c in FEATURE_AND_FARE_COLS]
        )
    )
    moments = Moments.from_row(trip_moments(trips).first().moments)
    if moments.rows == 0:
        return create_local_df(
            spark, [(0, *[None] * len(COEFFICIENT_COLS), None)], ROBUST_FIT_SCHEMA
        )

    initial_coefs = solve_ridge(moments)
    agg_exprs = _loss_and_derivatives(knee)
    best = _select_best_candidate(
        trips,
        [np.zeros(len(COEFFICIENT_COLS)) if initial_coefs is None else initial_coefs],
        agg_exprs,
    )
    improving = True
    while improving:
        candidate = _select_best_candidate(
            trips, [best.step(damping) for damping in DAMPING_FACTORS], agg_exprs
        )
        improving = candidate.mean_loss < (1 - tolerance) * best.mean_loss
        if candidate.mean_loss < best.mean_loss:
            best = candidate
    fit_row = (moments.rows, *best.coefficients.tolist(), best.mean_loss)
    return create_local_df(spark, [fit_row], ROBUST_FIT_SCHEMA)


def _loss_and_derivatives(knee: float) -> list[Column]:
    residual = col("residual")
    abs_error = F.abs("residual")
    terms = [lit(1.0), *map(col, FEATURE_COLS)]
    is_inlier = abs_error <= knee
    weight = knee / greatest(abs_error, lit(knee))

    def sum_curvature(condition: Column) -> Column:
        masked_weight = when(condition, weight).otherwise(0.0)
        return array(
            [
                F.sum(masked_weight * a * b)
                for a, b in combinations_with_replacement(terms, 2)
            ]
        )

    return [
        avg(
            when(is_inlier, abs_error * abs_error / 2).otherwise(
                knee * (abs_error - knee / 2)
            )
        ).alias("loss"),
        array([F.sum(weight * residual * term) for term in terms]).alias("pull"),
        sum_curvature(is_inlier).alias("inliers"),
        sum_curvature(~is_inlier).alias("outliers"),
    ]


def _select_best_candidate(
    trips: DataFrame, candidates: Sequence[np.ndarray], agg_exprs: list[Column]
) -> _CandidateFit:
    exploded_candidates = posexplode(
        lit([candidate.tolist() for candidate in candidates])
    )
    results = (
        trips.select("*", exploded_candidates.alias("candidate", "values"))
        .withColumns(
            {name: col("values")[i] for i, name in enumerate(COEFFICIENT_COLS)}
        )
        .withColumn("residual", col(FARE_COL) - predicted_fare())
        .groupBy("candidate")
        .agg(*agg_exprs)
        .collect()
    )
    best = min(results, key=lambda result: result.loss)
    curvatures = symmetric_matrix(best.inliers), symmetric_matrix(best.outliers)
    return _CandidateFit(
        candidates[best.candidate], best.loss, np.array(best.pull), *curvatures
    )
