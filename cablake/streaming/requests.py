"""Streaming jobs for riders' fare estimate requests.

Requests are deduplicated by ``request_id``. Neither stream uses a watermark, so file order and
batch boundaries never affect whether a request is counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cablake.functions.clock import date_of
from cablake.functions.geo import has_valid_coordinates, grid_cell
from cablake.models.pricing import quote_with_latest_model
from cablake.plans.places import AREAS, CELL_KEY
from cablake.schemas import FARE_REQUEST_SCHEMA, START_COLS
from cablake.sources.storage import Location
from cablake.streaming.repeats import StreamDeduplicator
from cablake.streaming.runtime import StreamJob
from cablake.streaming.sinks import AppendTable

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"
# Requests logged with a longer delay than this no longer reflect live demand.
ALLOWED_LATENESS = timedelta(minutes=10)


class FareQuotesStream(StreamJob):
    """Quotes each request once, using the latest model in ``models`` as of stream startup."""

    input_schema = FARE_REQUEST_SCHEMA

    def __init__(self, location: Location, models: DataFrame):
        super().__init__(location)
        schema = "request_id bigint, model_month string, status string, predicted_fare double"
        self._requests = StreamDeduplicator(location, date_of("requested_at"))
        self._table = AppendTable(location, StructType.fromDDL(schema))
        self._models = models

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_quotes(requests: DataFrame) -> None:
            self._table.append(
                quote_with_latest_model(requests, self._models), batch_id
            )

        self._requests.add(batch_df, batch_id, write_quotes)

    def read(self) -> DataFrame:
        return self._table.read()


class DemandWindowsStream(StreamJob):
    """Counts requests per area in sliding windows and routes late requests to a separate table.

    Each batch appends partial counts per window, which are summed on read.
    """

    input_schema = FARE_REQUEST_SCHEMA

    def __init__(self, location: Location):
        super().__init__(location)
        schema = StructType.fromDDL(
            "window_start timestamp_ntz, window_end timestamp_ntz, cell_x int, cell_y int, "
            "requests bigint"
        )
        self._requests = StreamDeduplicator(location, date_of("requested_at"))
        self._counts = AppendTable(location / "counts", schema)
        self._late = AppendTable(location / "late", FARE_REQUEST_SCHEMA)

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(requests: DataFrame) -> None:
            is_late = col("received_at") > col("requested_at") + ALLOWED_LATENESS
            window = F.window("requested_at", WINDOW_LENGTH, WINDOW_SLIDE)
            on_time_df = requests.filter(~is_late & has_valid_coordinates(START_COLS))
            counts_df = on_time_df.groupBy(
                window, *grid_cell(START_COLS, AREAS)
            ).count()
            flattened_df = counts_df.select("window.*", *CELL_KEY, "count").toDF(
                *self._counts.schema.names
            )
            self._counts.append(flattened_df, batch_id)
            self._late.append(requests.filter(is_late), batch_id)

        self._requests.add(batch_df, batch_id, write_batch)

    def read(self) -> DataFrame:
        windows = self._counts.read().groupBy("window_start", "window_end", *CELL_KEY)
        return windows.agg(F.sum("requests").alias("requests"))

    def late_requests(self) -> DataFrame:
        """Return the deduplicated requests that exceeded the allowed lateness."""
        return self._late.read()
