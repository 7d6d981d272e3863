"""Linear regression of fare on distance, duration and great-circle distance.

Least squares needs only the moments of the trip data. A single aggregation computes them for every
month or fold, leaving a system of three equations to solve per group.
"""

import math
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cablake.functions.columns import ColumnOrName, as_column
from cablake.operators.moments import Moments, moments_agg
from cablake.plans.staging import is_usable
from cablake.schemas import (
    COEFFICIENT_COLS,
    FARE_COL,
    FEATURE_COLS,
    FEATURE_AND_FARE_COLS,
    MODEL_SCHEMA,
    MONTH_COL,
)
from cablake.sources.tables import create_local_df

# Features are treated as collinear if their correlation matrix has an eigenvalue at or below this.
COLLINEARITY_TOLERANCE = 1e-12
EMPTY_MOMENTS = Moments.empty(len(FEATURE_AND_FARE_COLS))


class LinearFit(NamedTuple):
    """A fitted model in unscaled feature units. Without a unique fit, only the row count is set."""

    training_rows: int
    intercept: float | None = None
    coef_distance: float | None = None
    coef_duration: float | None = None
    coef_haversine: float | None = None
    rmse: float | None = None
    mean_fare: float | None = None

    @property
    def is_unique(self) -> bool:
        return self.intercept is not None


def trip_moments(staged: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate feature and fare ``moments`` of usable trips per group, in batch or streaming.

    Unusable trips are nulled out rather than dropped, so groups with no usable trips still appear.
    """
    keys = [
        as_column(group_col).alias(f"group_{idx}")
        for idx, group_col in enumerate(group_cols)
    ]
    values = [
        when(is_usable(), col(name)).alias(name) for name in FEATURE_AND_FARE_COLS
    ]
    trips = staged.select(*keys, *values)
    return trips.groupBy(trips.columns[: len(keys)]).agg(
        moments_agg(FEATURE_AND_FARE_COLS)
    )


def compute_moments_by_group(
    staged: DataFrame, group_col: ColumnOrName
) -> dict[Any, Moments]:
    """Collect moments by ``group_col``, which must be low-cardinality (a month, fold or flag)."""
    return {
        key: Moments.from_row(row)
        for key, row in trip_moments(staged, group_col).collect()
    }


def solve_ridge(moments: Moments, penalty: float = 0.0) -> np.ndarray | None:
    """Solve for the intercept and coefficients predicting the last column, or None if not unique.

    The solution minimises the mean squared error plus ``penalty`` times the sum of the squared
    coefficients of the standardised features.
    """
    scale = moments.deviations[:-1]
    if not (scale.all() and np.isfinite(moments.covariance[:-1]).all()):
        return None
    normal_matrix = moments.covariance[:-1, :-1] / np.outer(
        scale, scale
    ) + penalty * np.eye(len(scale))
    if np.linalg.eigvalsh(normal_matrix)[0] <= COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(normal_matrix, moments.covariance[:-1, -1] / scale) / scale
    return np.append(moments.means[-1] - slopes @ moments.means[:-1], slopes)


def mean_squared_error(moments: Moments, coefficients: np.ndarray) -> float:
    """Compute a model's mean squared error from ``moments``, returning infinity on overflow."""
    if not np.isfinite(moments.covariance).all():
        return math.inf
    residual_weights = np.append(-coefficients[1:], 1.0)
    bias = residual_weights @ moments.means - coefficients[0]
    return float(
        max(residual_weights @ moments.covariance @ residual_weights, 0.0) + bias**2
    )


def fit_least_squares(moments: Moments) -> LinearFit:
    """Fit an ordinary least squares model to the trips summarised by ``moments``."""
    coefficients = solve_ridge(moments)
    if coefficients is None:
        return LinearFit(moments.rows)
    rmse = math.sqrt(mean_squared_error(moments, coefficients))
    return LinearFit(
        moments.rows, *coefficients.tolist(), rmse, float(moments.means[-1])
    )


def fit_by_month(staged: DataFrame) -> dict[str, LinearFit]:
    """Fit a model for every source month that has staged trips."""
    return {
        month: fit_least_squares(moments)
        for month, moments in compute_moments_by_group(staged, MONTH_COL).items()
    }


def build_monthly_models(staged: DataFrame) -> DataFrame:
    """Build the model table, with one row for each source month that has a unique fit."""
    rows = [
        (month, *fit) for month, fit in fit_by_month(staged).items() if fit.is_unique
    ]
    return create_local_df(staged.sparkSession, rows, MODEL_SCHEMA)


def predicted_fare(features: tuple[ColumnOrName, ...] = FEATURE_COLS) -> Column:
    """Predict the fare using model coefficient columns already joined to the row."""
    intercept, *slopes = map(col, COEFFICIENT_COLS)
    return sum(
        (slope * as_column(feature) for slope, feature in zip(slopes, features)),
        intercept,
    )


def to_mllib_model(spark: SparkSession, fit: LinearFit) -> LinearRegressionModel:
    """Convert a unique fit to an MLlib model without retraining."""
    intercept, *slopes = (getattr(fit, name) for name in COEFFICIENT_COLS)
    weights = _py2java(spark.sparkContext, Vectors.dense(slopes))
    java_model_class = getattr(
        spark._jvm, "org.apache.spark.ml.regression.LinearRegressionModel"
    )
    model = LinearRegressionModel(java_model_class("fare_model", weights, intercept))
    model.set(model.labelCol, FARE_COL)
    return model


def fit_mllib_model(feature_table: DataFrame) -> LinearRegressionModel:
    """Train the equivalent least squares model with MLlib, for tools that load MLlib models."""
    return LinearRegression(labelCol=FARE_COL).fit(feature_table)
