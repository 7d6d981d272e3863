"""Predict the probability that a trip has a recorded tip, before the payment type is known."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, log, rint

from cablake.functions.clock import time_bin
from cablake.models.holdout import split_by_day
from cablake.schemas import FARE_COL, PICKUP_COL, VENDOR_COL
from cablake.sources.scratch import materialize
from cablake.sources.storage import Location

NUM_HASHED_FEATURES = 4096
# Probabilities are clipped to [EPSILON, 1 - EPSILON] so that none is exactly 0 or 1.
EPSILON = 1e-6


def train(trips: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression for ``tipped`` on a non-empty DataFrame of plausible trips.

    All features have low cardinality, so trips are pre-aggregated into weighted rows. The number
    of rows the optimiser iterates over therefore does not grow with the number of trips.
    """
    features = _feature_columns()
    counts_df = materialize(
        trips.withColumns(features).groupBy(*features, "tipped").count()
    )
    regression = LogisticRegression(
        weightCol="count", family="binomial", regParam=1e-3, tol=1e-5
    )
    return regression.fit(
        _hash_features(counts_df).withColumn("label", col("tipped").cast("double"))
    )


def with_tip_probability(model: LogisticRegressionModel, trips: DataFrame) -> DataFrame:
    """Add ``tip_probability``. A null or unseen vendor or rate code does not contribute to it."""
    probability = vector_to_array(col("probability"))[1]
    clipped_probability = least(greatest(probability, lit(EPSILON)), lit(1 - EPSILON))
    scored_df = model.transform(_hash_features(trips.withColumns(_feature_columns())))
    return scored_df.select(
        *trips.columns, clipped_probability.alias("tip_probability")
    )


def held_out_probabilities(staged: DataFrame, saved_models: Location) -> DataFrame:
    """Train and save the model, then return each held-out trip's label and tip probability."""
    output_cols = [VENDOR_COL, PICKUP_COL, FARE_COL, "tipped"]
    labelled_df = staged.withColumn("tipped", col("tip_amt") > 0)
    train_df, test_df = split_by_day(labelled_df, [*output_cols, "rate_code"])
    if train_df.isEmpty():
        return test_df.select(*output_cols, lit(0.5).alias("tip_probability"))
    model_path = (saved_models / "tips").uri
    train(train_df).write().overwrite().save(model_path)
    return with_tip_probability(LogisticRegressionModel.load(model_path), test_df).drop(
        "rate_code"
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "vendor": col(VENDOR_COL),
        "rate": col("rate_code").cast("string"),
        "time_of_day": time_bin(PICKUP_COL),
        "log_fare": rint(log(FARE_COL) * 10) / 10,
    }


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(numFeatures=NUM_HASHED_FEATURES, outputCol="features")
    return hasher.setInputCols(list(_feature_columns())).transform(df)
