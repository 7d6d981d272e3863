"""Queries for model training, scoring and evaluation."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from cablake.jobs import processing
from cablake.models import (
    anomalies,
    clusters,
    evaluation,
    forecast,
    linear,
    monitoring,
    pricing,
    robust,
    tips,
    upfront,
)
from cablake.models.features import assemble_features, unpack_features
from cablake.plans.requests import match_to_trips
from cablake.plans.staging import stage, filter_usable
from cablake.queries.inputs import (
    read_delivery,
    create_scratch_lake,
    build_staged_trips,
)
from cablake.schemas import (
    COORDINATE_COLS,
    FEATURE_AND_FARE_COLS,
    MONTH_COL,
    PICKUP_COL,
    VENDOR_COL,
)
from cablake.sources.scratch import materialize
from cablake.sources.tables import read_table


def score_fare_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Publish a quote for each historical request, using the latest saved model from an earlier month."""
    lake = create_scratch_lake(spark)
    delivery = read_delivery(spark, tables)
    processing.publish_models(lake, stage(delivery.rows), delivery.months)
    return processing.publish_fare_quotes(
        lake, read_table(spark, tables, "fare_requests")
    )


def quote_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each monthly model's quotes against the fares actually paid."""
    required_cols = (MONTH_COL, PICKUP_COL, *COORDINATE_COLS, *FEATURE_AND_FARE_COLS)
    trips = materialize(build_staged_trips(spark, tables).select(*required_cols))
    fare_requests = read_table(spark, tables, "fare_requests")
    quotes = pricing.quote_as_of_request(
        fare_requests, linear.build_monthly_models(trips)
    )
    return evaluation.quotes_against_rides(quotes, match_to_trips(fare_requests, trips))


def mllib_fare_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Train an MLlib model on all months, save and reload it, and predict each usable trip's fare."""
    features = materialize(
        assemble_features(
            filter_usable(build_staged_trips(spark, tables)), keep=[MONTH_COL]
        )
    )
    if features.isEmpty():
        return unpack_features(features.withColumn("predicted_fare", features.fare_amt))
    model_path = (create_scratch_lake(spark).mllib_models / "fare").uri
    linear.fit_mllib_model(features).save(model_path)
    model = LinearRegressionModel.load(model_path).setPredictionCol("predicted_fare")
    return unpack_features(model.transform(features))


def robust_fare_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the linear fare model on all months using Huber loss."""
    return robust.huber_fit(build_staged_trips(spark, tables))


def backtest_fare_model(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest each monthly model on the following month against a mean-fare baseline."""
    trips = materialize(
        build_staged_trips(spark, tables).select(MONTH_COL, *FEATURE_AND_FARE_COLS)
    )
    return evaluation.backtest(trips, linear.build_monthly_models(trips))


def fare_residuals_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the monthly models' residuals by vendor and time bin to show pricing bias."""
    required_cols = (MONTH_COL, VENDOR_COL, PICKUP_COL, *FEATURE_AND_FARE_COLS)
    trips = materialize(build_staged_trips(spark, tables).select(*required_cols))
    return evaluation.residuals_by_segment(trips, linear.build_monthly_models(trips))


def tune_fare_penalty(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the five-fold cross-validation error for each ridge penalty and flag the best one."""
    return evaluation.cross_validate(build_staged_trips(spark, tables))


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute correlations among the features and fare, with and without implausible trips."""
    return monitoring.correlations(build_staged_trips(spark, tables))


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure month-over-month distribution drift for the fare and each feature."""
    return monitoring.monthly_drift(build_staged_trips(spark, tables))


def upfront_fare_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict upfront fares for held-out trips from their locations and time."""
    return upfront.held_out_quotes(
        build_staged_trips(spark, tables), create_scratch_lake(spark).mllib_models
    )


def tip_likelihood_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability of a recorded tip for each held-out trip."""
    return tips.held_out_probabilities(
        build_staged_trips(spark, tables), create_scratch_lake(spark).mllib_models
    )


def pickup_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Return 20 pickup cluster centroids as suggested waiting locations for cabs."""
    return clusters.demand_areas(build_staged_trips(spark, tables))


def forecast_bin_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Return forecast and actual trip counts by date and time bin for the latest month."""
    delivery = read_delivery(spark, tables)
    return forecast.latest_month_forecast(stage(delivery.rows), delivery.months)


def trip_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each staged trip with its anomaly score and most anomalous feature."""
    return anomalies.score_trips(build_staged_trips(spark, tables))
