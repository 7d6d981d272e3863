"""Idempotent Parquet sinks for streams. Replaying a batch has the same effect as running it once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructType

from cablake.schemas import LONG, build_schema
from cablake.sources.storage import Location
from cablake.sources.tables import create_empty_df

TOMBSTONE_COL = "withdrawn"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch. A commit marker makes each partition visible."""

    location: Location
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_dir = self._rows / f"batch={batch_id}"
        df.write.parquet(batch_dir.uri, mode="overwrite")
        batch_dir.mark_finished()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self._rows.finished_partitions("batch")))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the batches in ``batch_ids``, or all committed batches by default."""
        if not (batch_ids := self.batches() if batch_ids is None else batch_ids):
            return create_empty_df(self.location.spark, self.schema)
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self._rows.uri
        )
        paths = ((self._rows / f"batch={batch_id}").uri for batch_id in batch_ids)
        return reader.parquet(*paths).select(self.schema.names)

    @property
    def _rows(self) -> Location:
        return self.location / "rows"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Each batch writes a partition of changed rows.

    Reads return the latest row per key, ordered by ``precedence``, unless it is a tombstone (flagged
    ``withdrawn``). Every ``snapshot_every`` batches, a full snapshot is written instead, and earlier
    partitions are no longer read. Files are sorted by ``file_order`` so that filters on those
    columns can skip most Parquet pages.
    """

    location: Location
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ("batch",)
    snapshot_every: int = 100
    file_order: Sequence[str] = ()

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changes, which must contain at most one row per key."""
        if self._is_snapshot(batch_id):
            existing_df = self._versions(batch_id)
            incoming_df = changes_df.withColumn("batch", lit(batch_id))
            changes_df = self._resolve(
                existing_df.unionByName(incoming_df, allowMissingColumns=True)
            )
        if self.file_order:
            changes_df = changes_df.sortWithinPartitions(*self.file_order)
        self._log.append(changes_df, batch_id)

    def read(
        self,
        before_batch: float = float("inf"),
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of the last committed batch before ``before_batch``.

        ``prefilter`` is applied to the stored row versions before they are merged. If it keeps a
        version, it must also keep all later versions of the same key.
        """
        return self._resolve(prefilter(self._versions(before_batch)))

    @property
    def _log(self) -> AppendTable:
        schema = build_schema(
            self.schema, **{TOMBSTONE_COL: BooleanType(), "batch": LONG}
        )
        return AppendTable(self.location, schema)

    def _is_snapshot(self, batch_id: int) -> bool:
        return batch_id > 0 and batch_id % self.snapshot_every == 0

    def _versions(self, before_batch: float) -> DataFrame:
        batch_ids = [
            batch_id for batch_id in self._log.batches() if batch_id < before_batch
        ]
        snapshot_id = max(filter(self._is_snapshot, batch_ids), default=0)
        return self._log.read(
            [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        )

    def _resolve(self, log_df: DataFrame) -> DataFrame:
        values = struct(log_df.drop(*self.keys).columns)
        sort_key = struct(*self.precedence)
        latest_df = log_df.groupBy(*self.keys).agg(
            max_by(values, sort_key).alias("newest")
        )
        is_active = isnotnull("newest") & ~col("newest")[TOMBSTONE_COL].eqNullSafe(True)
        return (
            latest_df.filter(is_active)
            .select(*self.keys, "newest.*")
            .select(self.schema.names)
        )
