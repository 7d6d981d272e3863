"""Schema validation for a stream's incoming files."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, regexp_extract
from pyspark.sql.types import StructType

from cablake.operators.schema_check import (
    DIFFERENCE_SCHEMA,
    SchemaDifference,
    compare_schemas,
)
from cablake.schemas import MONTH_COL, STRING, build_schema
from cablake.session import run_concurrently
from cablake.sources.footers import group_files_by_schema
from cablake.sources.storage import Location, literal_path
from cablake.sources.tables import create_empty_df, create_local_df
from cablake.streaming.sinks import AppendTable

log = logging.getLogger(__name__)

REJECTED_FILE_SCHEMA = build_schema(
    build_schema(file=STRING, kept_at=STRING), DIFFERENCE_SCHEMA
)
NOT_PARQUET = SchemaDifference("*", "unreadable", None, None, None, None)


@dataclass(frozen=True)
class SchemaValidator:
    """Accepts files that match ``schema`` exactly and quarantines the rest under ``location``.

    ``source_month`` is optional and defaults to the ``yyyy-MM`` in the file name.
    """

    location: Location
    schema: StructType

    def admit(self, files: Sequence[str], batch_id: int) -> DataFrame:
        """Return the rows of a batch's valid files, recording rejections idempotently."""
        spark = self.location.spark
        files_by_schema = group_files_by_schema(spark, files)
        rejections = [
            (file, None, *NOT_PARQUET) for file in files_by_schema.pop(None, [])
        ]
        valid_files, copy_steps = [], []
        for file_group in files_by_schema.values():
            actual_schema = spark.read.parquet(literal_path(file_group[0])).schema
            if not (differences := self._departures(actual_schema)):
                valid_files += file_group
                continue
            for file in file_group:
                log.warning("refused %s: %s", file, "; ".join(map(str, differences)))
                quarantine_uri = (
                    self.location / "files" / hashlib.sha256(file.encode()).hexdigest()
                ).uri
                copy_steps.append(
                    partial(self._copy, file, actual_schema, quarantine_uri)
                )
                rejections += [
                    (file, quarantine_uri, *difference) for difference in differences
                ]
        if rejections:
            run_concurrently(spark, *copy_steps)
            self._ledger.append(
                create_local_df(spark, rejections, REJECTED_FILE_SCHEMA).coalesce(1),
                batch_id,
            )
        return (
            self._read(valid_files)
            if valid_files
            else create_empty_df(spark, self.schema)
        )

    def refusals(self) -> DataFrame:
        """Return one row per rejected file and mismatched column; ``kept_at`` is the quarantine path."""
        return self._ledger.read()

    @property
    def _ledger(self) -> AppendTable:
        return AppendTable(self.location, REJECTED_FILE_SCHEMA)

    def _departures(self, actual_schema: StructType) -> list[SchemaDifference]:
        def drop_month_field(schema: StructType) -> StructType:
            return StructType(
                [f for f in schema if (f.name, f.dataType) != (MONTH_COL, STRING)]
            )

        return compare_schemas(
            drop_month_field(actual_schema), drop_month_field(self.schema)
        )

    def _copy(self, file: str, schema: StructType, target: str) -> None:
        df = self.location.spark.read.schema(schema).parquet(literal_path(file))
        df.write.parquet(target, mode="overwrite")

    def _read(self, files: Sequence[str]) -> DataFrame:
        df = self.location.spark.read.schema(self.schema).parquet(
            *map(literal_path, files)
        )
        if MONTH_COL not in self.schema.names:
            return df
        month_from_filename = regexp_extract("_metadata.file_name", r"\d{4}-\d\d", 0)
        return df.withColumn(MONTH_COL, coalesce(MONTH_COL, month_from_filename))
