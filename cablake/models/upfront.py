"""Predict an upfront fare using only the pickup time and the start and end coordinates.

Traffic, tariff changes and street layout affect fares multiplicatively, so the model is a ridge
regression on log fare. Categorical features are hashed, and the fit takes a single pass.
"""

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    degrees,
    exp,
    floor,
    hour,
    least,
    lit,
    log,
    log1p,
    pmod,
    weekday,
    when,
    xxhash64,
)

from cablake.functions.clock import month_number
from cablake.functions.geo import Point, great_circle_km, grid_cell
from cablake.models.holdout import split_by_day
from cablake.plans.staging import PLAUSIBLE_LIMITS
from cablake.schemas import COORDINATE_COLS, END_COLS, FARE_COL, PICKUP_COL, START_COLS
from cablake.sources.storage import Location

NUM_HASHED_FEATURES = 512
DISTRICTS_PER_DEGREE = 40
# Regularisation halves the coefficient of a category with about this many training trips.
SHRINKAGE_TRIPS = 5
# Fare quoted when there is no training data.
FALLBACK_FARE = 10.0


def train(trips: DataFrame) -> LinearRegressionModel:
    """Fit the model on a non-empty DataFrame of plausible trips."""
    regression = LinearRegression(
        regParam=SHRINKAGE_TRIPS / trips.count(), standardization=False, solver="normal"
    )
    return regression.fit(_with_features(trips).withColumn("label", log(FARE_COL)))


def quote(model: LinearRegressionModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_fare``. The input needs a pickup time and all four coordinates."""
    log_fare = least("prediction", lit(math.log(PLAUSIBLE_LIMITS[FARE_COL])))
    scored_df = model.transform(_with_features(trips))
    return scored_df.select(*trips.columns, exp(log_fare).alias("predicted_fare"))


def held_out_quotes(staged: DataFrame, saved_models: Location) -> DataFrame:
    """Train and save the model, then reload it to predict the fare of each held-out trip."""
    train_df, test_df = split_by_day(staged, [PICKUP_COL, *COORDINATE_COLS, FARE_COL])
    if train_df.isEmpty():
        return test_df.withColumn("predicted_fare", lit(FALLBACK_FARE))
    model_path = (saved_models / "upfront").uri
    train(train_df).write().overwrite().save(model_path)
    return quote(LinearRegressionModel.load(model_path), test_df)


def _with_features(trips: DataFrame) -> DataFrame:
    def get_district_id(point: Point) -> Column:
        return xxhash64(*grid_cell(point, DISTRICTS_PER_DEGREE))

    # Scale up so that regularisation aimed at rare categories barely affects the distance terms.
    log_distance = log1p(great_circle_km(START_COLS, END_COLS)) * 10
    delta_lon, delta_lat = (
        col(end) - col(start) for start, end in zip(START_COLS, END_COLS)
    )
    distance_features = {
        f"reach_{power}": F.pow(log_distance, power) for power in (1, 2, 3)
    }
    categorical_features = {
        "hour": hour(PICKUP_COL) + when(weekday(PICKUP_COL) >= 5, 24).otherwise(0),
        "month": month_number(PICKUP_COL),
        "heading": pmod(floor(degrees(atan2(delta_lat, delta_lon)) / 15), 12),
        "from": get_district_id(START_COLS),
        "to": get_district_id(END_COLS),
    }
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=[*distance_features, *categorical_features],
        categoricalCols=list(categorical_features),
        outputCol="features",
    )
    return hasher.transform(trips.withColumns(distance_features | categorical_features))
