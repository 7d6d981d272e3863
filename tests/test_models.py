"""Tests for the models against in-memory reference fits and held-out trips."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, when

from cablake.models import (
    anomalies,
    clusters,
    evaluation,
    forecast,
    linear,
    robust,
    tips,
    upfront,
)
from cablake.models.features import assemble_features
from cablake.operators.moments import Moments
from cablake.plans.staging import filter_plausible
from cablake.queries import models
from cablake.queries.inputs import build_staged_trips
from cablake.schemas import (
    COEFFICIENT_COLS,
    FARE_COL,
    FEATURE_COLS,
    MONTH_COL,
    PICKUP_COL,
    START_COLS,
)
from tests.builders import NAN, make_metered_trips, make_raw_trip, staged, values
from tests.comparison import fetch_pandas_df


def build_design_matrix_and_fares(trips: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    features = trips[list(FEATURE_COLS)].to_numpy(float)
    return np.column_stack([np.ones(len(trips)), features]), trips[FARE_COL].to_numpy()


def load_train_test_split(tables: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    trips = fetch_pandas_df("plausible", tables)
    is_test = trips[PICKUP_COL].dt.day % 5 == 0
    return trips[~is_test], trips[is_test]


def mean_absolute_error(actual, predicted) -> float:
    return np.abs(actual - predicted).mean()


def test_merged_partial_moments_match_full_dataset():
    def compute_moments(rows):
        return Moments(len(rows), rows.mean(axis=0), np.cov(rows.T, bias=True))

    rows = np.random.default_rng(1).normal(1e6, 2, (50, 3))
    merged = (
        Moments.empty(3)
        + compute_moments(rows[:7])
        + Moments.from_row(compute_moments(rows[7:]).to_row())
    )
    assert merged.rows == 50
    np.testing.assert_allclose(merged.means, compute_moments(rows).means)
    np.testing.assert_allclose(merged.covariance, compute_moments(rows).covariance)


def test_monthly_model_requires_unique_solution(spark):
    collinear_trips = [
        trip | {"Trip_Distance": int(trip["Trip_Dropoff_DateTime"][14:16]) / 4}
        for trip in make_metered_trips("2009-02")
    ]
    trips = (
        make_metered_trips("2009-01", 4)
        + collinear_trips
        + make_metered_trips("2009-03", 3)
    )
    trips += [trip | {"End_Lat": 38.8} for trip in make_metered_trips("2009-04")]
    trips += [make_raw_trip(source_month="2009-05", Fare_Amt=NAN)]
    fits = sorted(linear.fit_by_month(staged(spark, trips)).items())
    assert [fit.training_rows for _, fit in fits] == [4, 12, 3, 12, 0]
    assert [fit.is_unique for _, fit in fits] == [True, False, False, False, False]


def test_assemble_features_fails_on_null_unless_skipping_invalid_rows(spark):
    trips = staged(spark, [make_raw_trip(), make_raw_trip(Trip_Distance=None)])
    assert assemble_features(trips, handle_invalid="skip").count() == 1
    with pytest.raises(Exception, match="Encountered null"):
        assemble_features(trips).collect()


def test_cross_validation_matches_per_fold_refit(spark, tables):
    trips = fetch_pandas_df("usable", tables)
    design, fares = build_design_matrix_and_fares(trips)
    folds = trips[PICKUP_COL].dt.day.to_numpy() % 5

    def compute_cv_rmse(penalty):
        predictions = np.empty(len(fares))
        for fold in range(5):
            x, y = design[folds != fold], fares[folds != fold]
            coefficients = np.linalg.solve(
                x.T @ x + len(y) * penalty * np.diag(x.var(axis=0)), x.T @ y
            )
            predictions[folds == fold] = design[folds == fold] @ coefficients
        return np.sqrt(np.mean((fares - predictions) ** 2))

    errors = {penalty: compute_cv_rmse(penalty) for penalty in (0, 0.01, 0.1, 1, 10)}
    assert sorted(models.tune_fare_penalty(spark, tables).collect()) == [
        (
            penalty,
            len(trips),
            pytest.approx(error, rel=1e-9),
            error == min(errors.values()),
        )
        for penalty, error in errors.items()
    ]


def test_ridge_penalty_makes_underdetermined_fit_unique(spark):
    cv_results = evaluation.cross_validate(
        staged(spark, make_metered_trips("2009-01", 4)), penalties=[0, 1]
    )
    assert [(row.cv_rmse is None, row.is_best) for row in cv_results.collect()] == [
        (1, 0),
        (0, 1),
    ]


def test_robust_fit_minimizes_huber_loss(spark, tables):
    design, fares = build_design_matrix_and_fares(fetch_pandas_df("usable", tables))

    def huber_loss(coefficients):
        abs_residuals = np.abs(fares - design @ coefficients)
        return np.where(
            abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
        ).mean()

    irls_coefficients = np.zeros(4)
    for _ in range(500):
        weighted = design.T / np.maximum(np.abs(fares - design @ irls_coefficients), 1)
        irls_coefficients = np.linalg.solve(weighted @ design, weighted @ fares)

    (fit,) = models.robust_fare_fit(spark, tables).collect()
    assert fit.training_rows == len(fares)
    assert fit.mean_loss == pytest.approx(
        huber_loss([fit[name] for name in COEFFICIENT_COLS])
    )
    assert fit.mean_loss == pytest.approx(huber_loss(irls_coefficients), rel=1e-4)


def test_robust_fit_is_insensitive_to_single_outlier(spark):
    trips = staged(
        spark, [*make_metered_trips("2009-01", 200), make_raw_trip(Fare_Amt=5000.0)]
    )
    fit = robust.huber_fit(trips).first()
    assert [fit[name] for name in COEFFICIENT_COLS] == pytest.approx(
        [3, 2, 0.25, 0], abs=0.05
    )


def test_robust_fit_does_not_require_unique_solution(spark):
    assert robust.huber_fit(
        staged(spark, [make_raw_trip()])
    ).first().mean_loss == pytest.approx(0)


def test_pickup_clusters_converge_with_low_inertia(spark, tables):
    points = fetch_pandas_df("plausible", tables)[list(START_COLS)].to_numpy()
    areas = (
        models.pickup_clusters(spark, tables)
        .orderBy("centre_lon", "centre_lat")
        .toPandas()
    )
    centroids = areas[["centre_lon", "centre_lat"]].to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    inertia = squared_distances.min(axis=1).sum()

    def sum_of_squares(members):
        return ((members - members.mean(axis=0)) ** 2).sum()

    assert areas.cluster_id.tolist() == list(range(1, 21))
    assert areas.trips.tolist() == np.bincount(labels).tolist()
    np.testing.assert_allclose(
        areas.squared_distance_sum, np.bincount(labels, squared_distances.min(axis=1))
    )
    assert (
        sum(sum_of_squares(points[labels == label]) for label in range(20))
        >= 0.99 * inertia
    )
    assert inertia <= sum_of_squares(points) / 10


def test_each_distinct_pickup_gets_own_cluster_when_fewer_than_k(spark):
    lats = [38.70001] * 3 + [38.70002, 38.70003]
    trips = [
        make_raw_trip(Start_Lat=lat, Fare_Amt=fare) for fare, lat in enumerate(lats, 5)
    ]
    areas = sorted(clusters.demand_areas(staged(spark, trips)).collect())
    assert [(area.cluster_id, area.trips) for area in areas] == [(1, 3), (2, 1), (3, 1)]
    assert [area.squared_distance_sum for area in areas] == pytest.approx(
        [0, 0, 0], abs=1e-20
    )


def test_upfront_quotes_beat_median_and_linear_baselines_on_held_out_trips(
    spark, sample_tables
):
    training, test = load_train_test_split(sample_tables("0.01"))
    linear_baseline = np.poly1d(
        np.polyfit(training.haversine_distance, training[FARE_COL], 1)
    )
    quotes = models.upfront_fare_model(spark, sample_tables("0.01")).toPandas()
    mae = mean_absolute_error(quotes[FARE_COL], quotes.predicted_fare)
    assert sorted(quotes[PICKUP_COL]) == sorted(test[PICKUP_COL])
    assert mae <= mean_absolute_error(test[FARE_COL], training[FARE_COL].median()) / 2
    assert mae < mean_absolute_error(
        test[FARE_COL], linear_baseline(test.haversine_distance)
    )


def test_tip_probabilities_beat_base_rate_on_held_out_trips(spark, sample_tables):
    training, test = load_train_test_split(sample_tables("0.01"))
    scored = models.tip_likelihood_model(spark, sample_tables("0.01")).toPandas()

    def log_loss(probability):
        return -np.log(np.where(scored.tipped, probability, 1 - probability)).mean()

    assert sorted(scored.tipped) == sorted(test.tip_amt > 0)
    assert log_loss(scored.tip_probability) <= 0.97 * log_loss(
        (training.tip_amt > 0).mean()
    )


@pytest.mark.parametrize(
    ("predict", "outcome", "prediction", "limit"),
    [
        (upfront.held_out_quotes, FARE_COL, "predicted_fare", np.inf),
        (tips.held_out_probabilities, "tip_amt", "tip_probability", 1),
    ],
)
def test_held_out_predictions_are_in_range_without_target_leakage(
    spark, odd_tables, folder, predict, outcome, prediction, limit
):
    trips = filter_plausible(build_staged_trips(spark, odd_tables))
    masked_target = when(dayofmonth(PICKUP_COL) % 5 == 0, 99.0).otherwise(col(outcome))
    predictions, masked_predictions = (
        sorted(values(predict(df, folder), prediction))
        for df in (trips, trips.withColumn(outcome, masked_target))
    )
    assert 0 < predictions[0] <= predictions[-1] < limit
    assert masked_predictions == pytest.approx(predictions)


@pytest.mark.parametrize("training_days", [[], ["14"]])
def test_held_out_trips_get_predictions_with_little_or_no_training_data(
    spark, folder, training_days
):
    def make_trip(day):
        times = (f"2009-01-{day} 08:{minute}:00" for minute in (10, 20))
        return make_raw_trip(
            Trip_Pickup_DateTime=next(times), Trip_Dropoff_DateTime=next(times)
        )

    trips = staged(spark, [make_trip(day) for day in ["15", *training_days]])
    assert 0 < upfront.held_out_quotes(trips, folder).first().predicted_fare < 500
    assert 0 < tips.held_out_probabilities(trips, folder).first().tip_probability < 1


def test_forecast_beats_constant_baseline_without_using_target_month(
    spark, sample_tables
):
    tables = sample_tables("0.01")
    trips = fetch_pandas_df(
        f"binned WHERE strftime({PICKUP_COL}, '%Y-%m') = {MONTH_COL}", tables
    )
    months = sorted(trips[MONTH_COL].unique())
    latest = trips[trips[MONTH_COL] == months[-1]]
    num_history_bins = 4 * sum(pd.Period(month).days_in_month for month in months[:-1])

    result = models.forecast_bin_demand(spark, tables).toPandas()
    actual = result.set_index(["pickup_date", "time_bin"]).actual_trips
    expected = latest.groupby([latest[PICKUP_COL].dt.date, "time_bin"]).size()
    assert len(result) == 4 * pd.Period(months[-1]).days_in_month
    assert actual[actual > 0].to_dict() == expected.to_dict()
    baseline = (len(trips) - len(latest)) / num_history_bins
    assert mean_absolute_error(
        result.actual_trips, result.forecast_trips
    ) < mean_absolute_error(actual, baseline)

    history = build_staged_trips(spark, tables).where(col(MONTH_COL) < months[-1])
    history_only_forecast = forecast.latest_month_forecast(history, months)
    assert sorted(values(history_only_forecast, "forecast_trips")) == sorted(
        result.forecast_trips
    )


def test_forecast_is_zero_for_first_month(spark):
    result = forecast.latest_month_forecast(
        staged(spark, [make_raw_trip()]), ["2009-01"]
    )
    assert values(result, "forecast_trips") == [0] * 124


def test_injected_anomalies_get_high_scores_and_correct_facet(spark, sample_tables):
    anomaly_cases = {
        "fare_for_distance": {"Fare_Amt": 400.0, "Total_Amt": 400.5},
        "duration_for_distance": {"Trip_Dropoff_DateTime": "2009-01-15 10:40:00"},
        "total_for_charges": {"Total_Amt": 300.0},
        "passengers": {"Passenger_Count": 2**31 - 1},
    }
    injected = [
        make_raw_trip(vendor_name=facet, **overrides)
        for facet, overrides in anomaly_cases.items()
    ]
    trips = build_staged_trips(spark, sample_tables("0.01")).union(
        staged(spark, injected)
    )
    scored = anomalies.score_trips(trips).toPandas()
    injected_scores = scored[scored.vendor_name.str.lower().isin(anomaly_cases)]
    assert (
        injected_scores.oddest_facet.tolist()
        == injected_scores.vendor_name.str.lower().tolist()
    )
    assert len(injected_scores) == len(anomaly_cases)
    assert injected_scores.anomaly_score.min() > scored.anomaly_score.quantile(0.98)


def test_all_edge_case_trips_get_finite_anomaly_scores(spark, odd_tables):
    scores = values(models.trip_anomaly_scores(spark, odd_tables), "anomaly_score")
    assert len(scores) == len(fetch_pandas_df("staged", odd_tables))
    assert all(0 <= score < np.inf for score in scores)
