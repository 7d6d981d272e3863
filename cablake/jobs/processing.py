"""Processed layer: tables and models built from staged trips for analysts and data scientists."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cablake.models import linear, pricing
from cablake.models.features import assemble_features
from cablake.plans import analyst, history, sketches
from cablake.plans.staging import filter_usable
from cablake.schemas import MODEL_SCHEMA, MONTH_COL
from cablake.session import run_concurrently, sized_shuffle_partitions
from cablake.sources.deliveries import Delivery
from cablake.sources.lake import Lake
from cablake.sources.monthly import valid_month
from cablake.sources.storage import Location
from cablake.sources.tables import create_local_df, replace_table, get_input_bytes

log = logging.getLogger(__name__)


def process_months(lake: Lake, months: Sequence[str]) -> None:
    """Overwrite the feature tables, fare models and analyst tables for the given months.

    Each model is saved both as a row of coefficients and in MLlib format; see `load_model`.
    """
    staged = lake.staging.read(months)
    publishers = (
        publish_features,
        partial(publish_models, export=True),
        publish_analyst_tables,
    )
    run_concurrently(
        lake.spark, *(partial(publish, lake, staged, months) for publish in publishers)
    )
    log.info("processed %s", ", ".join(months))


def publish_features(lake: Lake, staged: DataFrame, months: Sequence[str]) -> int:
    """Write the monthly feature tables, then log and return the number of unusable trips."""
    lake.features.replace(
        assemble_features(filter_usable(staged), keep=[MONTH_COL]), months
    )
    count_deltas = staged.select(lit(1)).union(
        lake.features.read(months).select(lit(-1))
    )
    dropped_count = count_deltas.groupBy().sum().first()[0] or 0
    log.info(
        "left %d unusable trips out of the features of %s",
        dropped_count,
        ", ".join(months),
    )
    return dropped_count


def publish_models(
    lake: Lake, staged: DataFrame, months: Sequence[str], export: bool = False
) -> dict[str, linear.LinearFit]:
    """Fit and save the monthly fare models, and return the fits.

    A month without a unique fit is left without a model, even if it had one before. The MLlib
    model is written when ``export`` is set. Existing exports are always refreshed so they never
    go stale.
    """
    fits = linear.fit_by_month(staged)
    unique_fits = {month: fit for month, fit in fits.items() if fit.is_unique}
    export_months = [
        month for month in months if export or model_folder(lake, month).exists()
    ]
    run_concurrently(
        lake.spark,
        *(partial(_export_model, lake, m, unique_fits.get(m)) for m in export_months),
    )
    # Write the table last: its completion markers tell a resumed run that the exports are done too.
    rows = [(month, *fit) for month, fit in unique_fits.items()]
    lake.models.replace(create_local_df(lake.spark, rows, MODEL_SCHEMA), months)
    return fits


def model_folder(lake: Lake, month: str) -> Location:
    """Return the month's model directory for ``LinearRegressionModel.load``. It may not exist."""
    return lake.mllib_models / f"fare-{valid_month(month)}"


def load_model(lake: Lake, month: str) -> LinearRegressionModel | None:
    """Load the month's saved MLlib model, or return None if there is none."""
    folder = model_folder(lake, month)
    return (
        LinearRegressionModel.load(folder.uri)
        if (folder / "metadata").exists()
        else None
    )


def _export_model(lake: Lake, month: str, fit: linear.LinearFit | None) -> None:
    folder = model_folder(lake, month)
    if fit:
        linear.to_mllib_model(lake.spark, fit).write().overwrite().save(folder.uri)
    elif folder.exists():
        tombstone = create_local_df(
            lake.spark, [(f"{month} no longer has a unique fit",)], "line string"
        )
        tombstone.write.mode("overwrite").text(folder.uri)


def publish_analyst_tables(
    lake: Lake, staged: DataFrame, months: Sequence[str]
) -> None:
    """Write each month's analyst table as a single file, sorted in display order."""
    lake.analyst.replace(analyst.build_monthly_tables(staged), months)


def publish_route_sketches(
    lake: Lake, staged: DataFrame, months: Sequence[str]
) -> None:
    """Write the months' route sketches, used to estimate distinct routes over any period."""
    lake.route_sketches.replace(sketches.route_sketches(staged), months)


def publish_history(lake: Lake, deliveries: Sequence[Delivery]) -> None:
    """Unify the deliveries' schemas and overwrite their months in the trip history table."""
    months = sorted({month for delivery in deliveries for month in delivery.months})
    unified = history.unify_schemas(
        {delivery.name: delivery.rows for delivery in deliveries}
    )
    with sized_shuffle_partitions(lake.spark, get_input_bytes(unified)):
        lake.history.replace(unified, months)


def publish_fare_quotes(lake: Lake, requests: DataFrame) -> DataFrame:
    """Price historical requests with the saved models, then write and return the quotes table."""
    quotes = pricing.quote_as_of_request(requests, lake.models.read())
    return replace_table(lake.fare_quotes, quotes)
