"""Staging layer: cleaned trips, quarantined rows and vendor corrections."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cablake.plans import corrections
from cablake.plans.raw_quality import bad_coordinate_rows
from cablake.plans.staging import stage
from cablake.schemas import MONTH_COL
from cablake.session import run_concurrently, sized_shuffle_partitions
from cablake.sources.lake import Lake
from cablake.sources.monthly import IncompleteMonthError
from cablake.sources.tables import get_input_bytes

log = logging.getLogger(__name__)


def stage_months(lake: Lake, months: Sequence[str]) -> None:
    """Stage the months from the raw area."""
    publish_staged(lake, lake.raw.read(months), months)


def publish_staged(lake: Lake, raw: DataFrame, months: Sequence[str]) -> None:
    """Clean the raw rows and overwrite the staging partitions for the given months.

    Corrections previously merged into these months are reapplied.
    """
    table, trips = lake.staging, stage(raw)
    if any(map(lake.corrections.has, months)):
        table = lake.corrected
        trips = corrections.apply(trips, lake.corrections.read(months))
    with sized_shuffle_partitions(lake.spark, get_input_bytes(raw)):
        table.replace(trips, months)
    log.info("staged %s", ", ".join(months))


def quarantine_months(lake: Lake, raw: DataFrame, months: Sequence[str]) -> None:
    """Overwrite the months' quarantine partitions with raw rows dropped for invalid coordinates."""
    lake.quarantine.replace(bad_coordinate_rows(raw), months)


def merge_corrections(lake: Lake, raw_corrections: DataFrame) -> None:
    """Merge corrections into staging, rewriting only the months that have a valid correction.

    The latest correction for each trip is persisted, including voids, so the merge is idempotent
    and an older correction that arrives out of order has no effect. A merge interrupted at any
    point can be completed by rerunning it.
    """
    month_validity = (
        raw_corrections.select(MONTH_COL, corrections.is_valid_correction())
        .distinct()
        .collect()
    )
    months = sorted(month for month, is_valid in month_validity if is_valid)
    months_with_rejects = sorted(
        month for month, is_valid in month_validity if not is_valid
    )
    trips = _load_trips_to_correct(lake, months)

    def write_rejected_corrections() -> None:
        existing = lake.set_aside_corrections.read(months_with_rejects)
        combined = existing.unionByName(
            corrections.get_rejected_corrections(raw_corrections)
        )
        lake.set_aside_corrections.replace(combined.distinct(), months_with_rejects)

    def upsert_corrections() -> None:
        combined = lake.corrections.read(months).unionByName(
            corrections.stage_corrections(raw_corrections)
        )
        lake.corrections.replace(corrections.get_latest_corrections(combined), months)

    def back_up_months_without_raw() -> None:
        interrupted = set(lake.before_merge.months()) - set(lake.staging.months())
        if months_to_back_up := sorted(
            set(months) - set(lake.raw.months()) - interrupted
        ):
            lake.before_merge.replace(trips, months_to_back_up)

    with sized_shuffle_partitions(
        lake.spark, get_input_bytes(trips) + get_input_bytes(raw_corrections)
    ):
        run_concurrently(
            lake.spark,
            write_rejected_corrections,
            upsert_corrections,
            back_up_months_without_raw,
        )
        if months:
            lake.corrected.replace(
                corrections.apply(trips, lake.corrections.read(months)), months
            )


def _load_trips_to_correct(lake: Lake, months: Sequence[str]) -> DataFrame:
    """Load the staged trips for the given months.

    Months that an interrupted merge left without a completion marker are recovered from the raw
    layer or the pre-merge backup.
    """
    staged = set(months) & set(lake.staging.months())
    landed = (set(months) - staged) & set(lake.raw.months())
    backed_up = (set(months) - staged - landed) & set(lake.before_merge.months())
    never_staged = [month for month in landed if not lake.corrections.has(month)]
    unrecoverable = [
        m
        for m in set(months) - staged - landed - backed_up
        if lake.staging.folder(m).exists()
    ]
    if incomplete := sorted(never_staged + unrecoverable):
        raise IncompleteMonthError(f"stage {incomplete} before correcting them")
    trips = lake.staging.read(sorted(staged)).union(
        lake.before_merge.read(sorted(backed_up))
    )
    return trips.unionByName(stage(lake.raw.read(sorted(landed)))) if landed else trips
