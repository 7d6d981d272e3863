"""Resumable backfill that runs deliveries through landing, staging and processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from cablake.jobs.landing import land_each
from cablake.jobs.processing import process_months
from cablake.jobs.staging import stage_months
from cablake.models.evaluation import root_mean_square
from cablake.models.features import unpack_features
from cablake.models.linear import predicted_fare
from cablake.operators.schema_check import SchemaMismatchError
from cablake.schemas import FARE_COL, MONTH_COL
from cablake.sources.deliveries import Delivery
from cablake.sources.lake import Lake
from cablake.sources.monthly import MonthlyTable

# Months are batched into one Spark job until their raw data reaches this size. Batching small
# months keeps the cluster utilized, while a large month writes full-sized files on its own and is
# the most work an interruption can lose.
JOB_BYTES = 64 * 2**30


@dataclass(frozen=True)
class RunReport:
    """Summary of the months each job ran for and the deliveries that were rejected."""

    landed: list[str]
    staged: list[str]
    processed: list[str]
    refusals: dict[str, SchemaMismatchError]


def run_months(
    lake: Lake,
    deliveries: Sequence[Delivery],
    resume: bool = False,
    job_bytes: int = JOB_BYTES,
) -> RunReport:
    """Land, stage and process every delivered month, each job reading the previous job's output.

    With ``resume``, a job skips months whose output is complete and no older than its input.
    Progress of earlier runs is inferred only from their stored outputs.
    """
    already_landed = set(lake.raw.months()) if resume else set()
    months = {month for delivery in deliveries for month in delivery.months}
    to_land = [
        subset for d in deliveries if (subset := d.only(months - already_landed)).months
    ]
    schema_errors = land_each(lake, to_land)
    landed = {
        month for d in to_land if d.name not in schema_errors for month in d.months
    }

    report = RunReport(sorted(landed), [], [], schema_errors)
    outputs = (lake.features, lake.models, lake.analyst)
    for batch in _batch_months_by_size(
        lake.raw, sorted(landed | (months & already_landed)), job_bytes
    ):
        if pending := [
            m for m in batch if m in landed or _is_stale(m, lake.raw, lake.staging)
        ]:
            stage_months(lake, pending)
            report.staged.extend(pending)
        if pending := [
            m
            for m in batch
            if m in report.staged or _is_stale(m, lake.staging, *outputs)
        ]:
            process_months(lake, pending)
            report.processed.extend(pending)
    return report


def _batch_months_by_size(
    raw: MonthlyTable, months: Sequence[str], job_bytes: int
) -> Iterator[list[str]]:
    batch, batch_bytes = [], 0
    for month in months:
        batch.append(month)
        batch_bytes += raw.size([month])
        if batch_bytes >= job_bytes or month == months[-1]:
            yield batch
            batch, batch_bytes = [], 0


def _is_stale(month: str, source: MonthlyTable, *outputs: MonthlyTable) -> bool:
    source_time = source.folder(month).finished_at()
    output_times = (output.folder(month).finished_at() for output in outputs)
    return any(time is None or time < source_time for time in output_times)


def build_inventory(lake: Lake) -> DataFrame:
    """Compute per-layer row counts and metrics for every landed month from the stored outputs."""
    raw_counts = lake.raw.read().groupBy(MONTH_COL).agg(count("*").alias("raw_rows"))
    staged_counts = (
        lake.staging.read().groupBy(MONTH_COL).agg(count("*").alias("staged_rows"))
    )
    # Safe to broadcast: there is at most one model per month.
    feature_stats = (
        unpack_features(lake.features.read())
        .join(broadcast(lake.models.read()), MONTH_COL, "left")
        .groupBy(MONTH_COL)
        .agg(
            count("*").alias("feature_rows"),
            root_mean_square(col(FARE_COL) - predicted_fare()).alias("model_rmse"),
        )
    )
    analyst_stats = (
        lake.analyst.read()
        .groupBy(MONTH_COL)
        .agg(
            count("*").alias("analyst_rows"),
            F.sum("total_passengers").alias("total_passengers"),
        )
    )
    count_cols = ["raw_rows", "staged_rows", "feature_rows", "analyst_rows"]
    return (
        raw_counts.join(staged_counts, MONTH_COL, "left")
        .join(feature_stats, MONTH_COL, "left")
        .join(analyst_stats, MONTH_COL, "left")
        .fillna(0, count_cols)
        .select(MONTH_COL, *count_cols, "total_passengers", "model_rmse")
    )
