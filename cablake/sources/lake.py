"""Directory layout of the data lake under a single storage root."""

from pyspark.sql import SparkSession

from cablake import schemas
from cablake.sources.monthly import MonthlyTable, VersionedTable
from cablake.sources.storage import Location


class Lake:
    """Catalog of the lake's raw, staging, processed and streaming output tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        raw, staging, processed = (
            self.root / layer for layer in ("raw", "staging", "processed")
        )

        # Read-only landing directory for deliveries and reference tables such as the city's zones.
        self.incoming = self.root / "incoming"
        self.raw = MonthlyTable(raw / "trips", schemas.RAW_SCHEMA)

        self.staging = MonthlyTable(staging / "trips", schemas.STAGED_SCHEMA)
        # The same files as `staging`, read with the ID of the correction that wrote each row, if any.
        self.corrected = MonthlyTable(staging / "trips", schemas.CORRECTED_SCHEMA)
        # Snapshots taken before the latest merge, for months that have no raw data to rebuild from.
        self.before_merge = MonthlyTable(
            staging / "before_merge", schemas.STAGED_SCHEMA
        )
        self.quarantine = MonthlyTable(
            staging / "quarantine", schemas.QUARANTINE_SCHEMA
        )
        self.corrections = VersionedTable(
            staging / "corrections", schemas.STAGED_CORRECTION_SCHEMA
        )
        self.set_aside_corrections = VersionedTable(
            staging / "set_aside_corrections", schemas.REJECTED_CORRECTION_SCHEMA
        )

        self.features = MonthlyTable(processed / "features", schemas.FEATURE_SCHEMA)
        self.models = MonthlyTable(processed / "fare_models", schemas.MODEL_SCHEMA)
        self.analyst = MonthlyTable(processed / "analyst", schemas.ANALYST_SCHEMA)
        self.history = MonthlyTable(processed / "history", schemas.HISTORY_SCHEMA)
        self.route_sketches = MonthlyTable(
            processed / "routes", schemas.ROUTE_SKETCH_SCHEMA
        )
        self.mllib_models = processed / "mllib_models"
        self.daily_metrics = processed / "daily_metrics"
        self.fare_quotes = processed / "fare_quotes"
        self.reports = processed / "reports"

        self.warehouse = self.root / "warehouse"
        self.streams = self.root / "streams"
