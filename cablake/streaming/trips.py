"""Streaming jobs for raw trips and corrections, using the same transformations as the batch jobs.

None uses a watermark: pickup timestamps can be off by years, and late trips must still be counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from cablake import schemas
from cablake.models.linear import (
    EMPTY_MOMENTS,
    LinearFit,
    fit_least_squares,
    trip_moments,
)
from cablake.operators.moments import MOMENTS_TYPE, Moments
from cablake.plans import analyst, corrections
from cablake.plans.staging import clean
from cablake.schemas import (
    FARE_COL,
    FEATURE_AND_FARE_COLS,
    PICKUP_COL,
    RAW_TIME_COLS,
    select_fields,
    build_schema,
)
from cablake.sources.storage import Location
from cablake.sources.tables import create_local_df
from cablake.streaming.monthly_log import ROWS_PER_FILE, MonthlyLog
from cablake.streaming.repeats import StreamDeduplicator
from cablake.streaming.runtime import StreamJob
from cablake.streaming.sinks import UpsertTable


def _create_trip_deduplicator(
    location: Location, *required_cols: str
) -> StreamDeduplicator:
    """Create a deduplicator that stages unseen raw rows and keeps only ``required_cols``."""
    unused_cols = [
        name for name in schemas.STAGED_SCHEMA.names if name not in required_cols
    ]
    pickup_date = substring(RAW_TIME_COLS[0], 1, 10).try_cast("date")
    return StreamDeduplicator(
        location, pickup_date, lambda raw_df: clean(raw_df).drop(*unused_cols)
    )


class StagedTripsStream(StreamJob):
    """Appends staged trips to a table partitioned by month, deduplicating across batches."""

    input_schema = schemas.RAW_SCHEMA

    def __init__(self, location: Location):
        super().__init__(location)
        self._trips = _create_trip_deduplicator(location, *schemas.STAGED_SCHEMA.names)
        self._table = MonthlyLog(location / "trips", schemas.STAGED_SCHEMA)

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        self._trips.add(
            batch_df, batch_id, lambda trips: self._table.append(trips, batch_id)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def compact(
        self, months: Sequence[str] | None = None, file_rows: int = ROWS_PER_FILE
    ) -> list[Location]:
        """Compact ``months`` (default: all), sorting by pickup time; see `MonthlyLog.compact`."""
        return self._table.compact(PICKUP_COL, months, file_rows)


class DailyMetricsStream(StreamJob):
    """Maintains the analyst metrics per date and time bin, upserting only the changed groups."""

    input_schema = schemas.RAW_SCHEMA

    def __init__(self, location: Location):
        super().__init__(location)
        self._trips = _create_trip_deduplicator(
            location, PICKUP_COL, FARE_COL, "passenger_count", "haversine_distance"
        )
        self._table = UpsertTable(
            location, schemas.DAILY_SUMS_SCHEMA, analyst.DATE_BIN_KEY
        )

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert_metrics(trips: DataFrame) -> None:
            sums_df = analyst.update_daily_sums(
                self._table.read(before_batch=batch_id), trips
            )
            self._table.upsert(
                sums_df.filter("is_changed").drop("is_changed"), batch_id
            )

        self._trips.add(batch_df, batch_id, upsert_metrics)

    def read(self) -> DataFrame:
        return self._table.read().select(schemas.DAILY_METRICS_SCHEMA.names)


class FareModelStream(StreamJob):
    """Refits the fare model on the full trip history after each batch.

    Cumulative moments are stored with the model, so each batch only has to add its own.
    """

    input_schema = schemas.RAW_SCHEMA

    def __init__(self, location: Location):
        super().__init__(location)
        self._trips = _create_trip_deduplicator(location, *FEATURE_AND_FARE_COLS)
        self._table = UpsertTable(
            location, build_schema(schemas.FIT_SCHEMA, moments=MOMENTS_TYPE), ()
        )

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        def refit(trips: DataFrame) -> None:
            previous_moments = self._table.read(before_batch=batch_id).select("moments")
            moment_rows = previous_moments.union(trip_moments(trips)).collect()
            moments = sum(
                (Moments.from_row(row.moments) for row in moment_rows), EMPTY_MOMENTS
            )
            model_rows = [(*fit_least_squares(moments), moments.to_row())]
            self._table.upsert(
                create_local_df(trips.sparkSession, model_rows, self._table.schema),
                batch_id,
            )

        self._trips.add(batch_df, batch_id, refit)

    def read(self) -> DataFrame:
        """Return the current fit as a single row, or an empty fit before the first batch."""
        fit = self._table.read().drop("moments").first() or LinearFit(training_rows=0)
        return create_local_df(self.location.spark, [fit], schemas.FIT_SCHEMA)


class CorrectionsStream(StreamJob):
    """Maintains the latest correction per trip. Voids are retained so older puts cannot undo them.

    The table orders row versions by correction precedence, so the stream needs no state of its own.
    """

    input_schema = schemas.RAW_CORRECTION_SCHEMA

    def __init__(self, location: Location):
        super().__init__(location)
        value_cols = (
            "correction_id",
            "issued_at",
            "change_kind",
            FARE_COL,
            "total_amt",
        )
        schema = select_fields(
            schemas.STAGED_CORRECTION_SCHEMA, *corrections.TRIP_KEY, *value_cols
        )
        self._table = UpsertTable(
            location, schema, corrections.TRIP_KEY, corrections.PRECEDENCE
        )

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_df = corrections.stage_corrections(batch_df).select(
            self._table.schema.names
        )
        self._table.upsert(corrections.get_latest_corrections(staged_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
