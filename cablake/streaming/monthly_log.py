"""A month-partitioned table that can be compacted while a stream appends to it."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from cablake.schemas import MONTH_COL
from cablake.session import run_concurrently
from cablake.sources.monthly import valid_month
from cablake.sources.storage import Location, OwnedDirectories
from cablake.sources.tables import create_empty_df, list_source_months

# Target row count per compacted file. Files are capped at twice this number.
ROWS_PER_FILE = 1_000_000


class Part(NamedTuple):
    """A subpartition of a month: one batch's rows, or a sorted compaction up to that batch."""

    batch: int
    is_sorted: bool

    @classmethod
    def parse(cls, name: str) -> "Part":
        kind, _, batch_id = name.removeprefix("part=").partition("-")
        return cls(int(batch_id), kind == "sorted")

    def __str__(self) -> str:
        return f"{'sorted' if self.is_sorted else 'batch'}-{self.batch}"


class MonthlyLog:
    """An append log of ``source_month=yyyy-MM/part=...`` partitions, each visible once committed.

    Readers use a month's latest compacted part plus any later batches. Committing a compacted part
    atomically supersedes all earlier parts, so readers always see each row exactly once.
    """

    def __init__(self, location: Location, schema: StructType):
        self._location, self._schema = location, schema
        self._own = OwnedDirectories()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. A retry skips months where the batch is already committed."""
        part = Part(batch_id, is_sorted=False)
        months = [
            m
            for m in list_source_months(df)
            if all(existing < part for existing in self._current(m))
        ]
        part_dirs = [self._own.claim(self._folder(month, part)) for month in months]
        pending_df = df.filter(col(MONTH_COL).isin(months)).select(self._schema.names)
        writer = pending_df.withColumn("part", lit(str(part))).write.partitionBy(
            MONTH_COL, "part"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._location.uri, "overwrite"
        )
        for part_dir in part_dirs:
            part_dir.mark_finished()

    def months(self) -> list[str]:
        """Return the months that have a partition directory, in ascending order."""
        return sorted(
            month_dir.uri[-7:]
            for month_dir in self._location.matching(f"{MONTH_COL}=*")
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(
            [self._folder(m, p) for m in self.months() for p in self._current(m)]
        )

    def compact(
        self,
        sort_col: str,
        months: Sequence[str] | None = None,
        file_rows: int = ROWS_PER_FILE,
    ) -> list[Location]:
        """Rewrite uncompacted months into a few files, sorted by ``sort_col`` with nulls first.

        Superseded directories are deleted if this instance wrote them. Those from other runs are
        returned, so the caller can delete them once no reader is using them.
        """
        months = self.months() if months is None else months
        steps = (
            partial(self._compact_month, month, sort_col, file_rows) for month in months
        )
        run_concurrently(self._location.spark, *steps)
        superseded_dirs = [
            part_dir for month in months for part_dir in self._superseded(month)
        ]
        return [
            part_dir for part_dir in superseded_dirs if not self._own.remove(part_dir)
        ]

    def _compact_month(self, month: str, sort_col: str, file_rows: int) -> None:
        parts = self._current(month)
        if not parts or parts[-1].is_sorted:
            return
        df = self._read([self._folder(month, part) for part in parts]).drop(MONTH_COL)
        num_files = max(math.ceil(df.count() / file_rows), 1)
        # The hash acts as a tiebreaker, so a skewed sort key can be split across range partitions.
        repartitioned_df = df.repartitionByRange(
            num_files, sort_col, xxhash64(*df.columns)
        )
        part_dir = self._own.claim(
            self._folder(month, Part(parts[-1].batch, is_sorted=True))
        )
        writer = repartitioned_df.sortWithinPartitions(sort_col).write.option(
            "maxRecordsPerFile", 2 * file_rows
        )
        writer.parquet(part_dir.uri, mode="overwrite")
        part_dir.mark_finished()

    def _current(self, month: str) -> list[Part]:
        committed = sorted(
            map(Part.parse, self._month(month).finished_partitions("part"))
        )
        return committed[
            max((i for i, part in enumerate(committed) if part.is_sorted), default=0) :
        ]

    def _superseded(self, month: str) -> list[Location]:
        oldest_active = self._current(month)[:1]
        parts = map(Part.parse, self._month(month).names())
        return [self._folder(month, part) for part in parts if [part] < oldest_active]

    def _month(self, month: str) -> Location:
        return self._location / f"{MONTH_COL}={valid_month(month)}"

    def _folder(self, month: str, part: Part) -> Location:
        return self._month(month) / f"part={part}"

    def _read(self, part_dirs: list[Location]) -> DataFrame:
        spark = self._location.spark
        if not part_dirs:
            return create_empty_df(spark, self._schema)
        reader = spark.read.schema(self._schema).option("basePath", self._location.uri)
        return reader.parquet(*(part_dir.uri for part_dir in part_dirs)).select(
            self._schema.names
        )
