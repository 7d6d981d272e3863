"""Generate fare quotes from the monthly models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, isnull, least, lit, when

from cablake.functions.clock import month_number, month_start
from cablake.functions.geo import great_circle_km, has_valid_coordinates
from cablake.functions.values import is_finite, is_true
from cablake.models.linear import predicted_fare
from cablake.schemas import (
    COEFFICIENT_COLS,
    COORDINATE_COLS,
    END_COLS,
    INT,
    MONTH_COL,
    START_COLS,
    build_schema,
)
from cablake.sources.tables import create_local_df

PLANNED_TRIP_COLS = ("planned_miles", "planned_minutes")


def quote_as_of_request(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Price each distinct request with the latest model from before the request month.

    Models are forward-filled over a monthly calendar, which turns the as-of join into a broadcast
    equi-join against a lookup table with one row per month.
    """
    coefficients = models.select(col(MONTH_COL).alias("model_month"), *COEFFICIENT_COLS)
    effective_month = month_number(month_start("model_month")) + 1
    models_by_effective_month = {
        row[0]: row[1:] for row in coefficients.select(effective_month, "*").collect()
    }
    last_effective_month = max(models_by_effective_month, default=0)
    calendar, model = [], None
    for month in range(
        min(models_by_effective_month, default=1), last_effective_month + 1
    ):
        model = models_by_effective_month.get(month, model)
        calendar.append((*model, month))
    model_lookup = create_local_df(
        requests.sparkSession, calendar, build_schema(coefficients.schema, month=INT)
    )

    month = least(month_number("requested_at"), lit(last_effective_month)).alias(
        "month"
    )
    distinct_requests = requests.select(
        "request_id", month, *COORDINATE_COLS, *PLANNED_TRIP_COLS
    ).distinct()
    return _quote(distinct_requests.join(broadcast(model_lookup), "month", "left"))


def quote_with_latest_model(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Price every request in a batch or streaming DataFrame with the latest month's model."""
    latest_model = models.orderBy(desc(MONTH_COL)).first()

    def to_literal(name: str) -> Column:
        return lit(latest_model[name] if latest_model else None).cast(
            models.schema[name].dataType
        )

    model_cols = {
        "model_month": to_literal(MONTH_COL),
        **{name: to_literal(name) for name in COEFFICIENT_COLS},
    }
    return _quote(requests.withColumns(model_cols))


def _quote(requests_with_model: DataFrame) -> DataFrame:
    has_valid_miles, has_valid_minutes = (
        is_finite(name) & (col(name) >= 0) for name in PLANNED_TRIP_COLS
    )
    is_valid = is_true(
        has_valid_coordinates(START_COLS, END_COLS)
        & has_valid_miles
        & has_valid_minutes
    )
    status = when(~is_valid, "invalid").when(isnull("model_month"), "no_model")
    fare = predicted_fare((*PLANNED_TRIP_COLS, great_circle_km(START_COLS, END_COLS)))
    return requests_with_model.select(
        "request_id",
        "model_month",
        status.otherwise("priced").alias("status"),
        when(is_valid, fare).alias("predicted_fare"),
    )
