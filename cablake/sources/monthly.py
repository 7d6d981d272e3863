"""Parquet tables that are read, overwritten and committed by month partition."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cablake.schemas import MONTH_COL
from cablake.sources.storage import Location
from cablake.sources.tables import create_empty_df


class IncompleteMonthError(RuntimeError):
    """Raised when a requested month has not been committed."""


def valid_month(text: str) -> str:
    """Validate that ``text`` is a ``yyyy-MM`` month, and so safe to use in a path, and return it."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise ValueError(f"not a month written yyyy-MM: {text!r}")
    return text


@dataclass(frozen=True)
class MonthlyTable:
    """A plain Parquet table with one ``source_month=yyyy-MM`` partition per month.

    A month is committed only once its partition has a ``_SUCCESS`` marker, which is written last.
    """

    location: Location
    schema: StructType

    def folder(self, month: str) -> Location:
        return self.location / f"{MONTH_COL}={valid_month(month)}"

    def months(self) -> list[str]:
        """Return the committed months in ascending order."""
        return self.location.finished_partitions(MONTH_COL)

    def size(self, months: Sequence[str]) -> int:
        """Return the total size in bytes of the given committed months."""
        return sum(self.folder(month).size() for month in months)

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read ``months`` (default: all committed) without listing files in other partitions."""
        committed = self.months()
        months = committed if months is None else months
        if uncommitted := sorted(set(months) - set(committed)):
            raise IncompleteMonthError(
                f"{self.location.uri} has not finished {uncommitted}"
            )
        if not months:
            return create_empty_df(self.location.spark, self.schema)
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.uri
        )
        return reader.parquet(*(self.folder(m).uri for m in months)).select(
            self.schema.names
        )

    def replace(self, df: DataFrame, months: Sequence[str]) -> None:
        """Overwrite the partitions for ``months`` with the matching rows of ``df``.

        A single Spark job writes all partitions and swaps them in only after every task succeeds,
        so a failed attempt leaves the table unchanged. Other months are never modified.
        """
        old_files = {month: self.folder(month).any_entry() for month in months}
        (
            df.filter(col(MONTH_COL).isin(*months))
            .select(self.schema.names)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.location.uri, mode="overwrite", partitionBy=MONTH_COL)
        )
        for month, old_file in old_files.items():
            partition_dir = self.folder(month)
            if old_file and old_file.exists():
                # Dynamic overwrite skips partitions with no new rows, which would leave stale data.
                empty_df = create_empty_df(self.location.spark, self.schema).drop(
                    MONTH_COL
                )
                empty_df.write.parquet(partition_dir.uri, mode="overwrite")
            partition_dir.mark_finished()


@dataclass(frozen=True)
class VersionedTable:
    """A month-partitioned table that is versioned to support read-modify-write updates.

    Nothing is overwritten: each write adds a ``version=n`` directory to the month, and readers use
    the latest committed version. An interrupted write leaves the previous version current.
    """

    location: Location
    schema: StructType

    def has(self, month: str) -> bool:
        """Return whether the month has a committed version."""
        return bool(self._latest([month]))

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read the latest committed version of ``months`` (default: all), skipping any without one."""
        if months is None:
            months = [
                directory.uri[-7:]
                for directory in self.location.matching(f"{MONTH_COL}=*")
            ]
        if not (version_dirs := self._latest(months)):
            return create_empty_df(self.location.spark, self.schema)
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.uri
        )
        return reader.parquet(*(directory.uri for directory in version_dirs)).select(
            self.schema.names
        )

    def replace(self, df: DataFrame, months: Sequence[str]) -> None:
        """Write a new version of each of ``months`` from the matching rows of ``df``."""
        if not months:
            return
        existing_versions = (
            name for month in months for name in self._month(month).names()
        )
        version = (
            max(
                (int(name.removeprefix("version=")) for name in existing_versions),
                default=0,
            )
            + 1
        )
        filtered_df = df.filter(col(MONTH_COL).isin(*months)).select(self.schema.names)
        writer = filtered_df.withColumn("version", lit(version)).write.partitionBy(
            MONTH_COL, "version"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.location.uri, "overwrite"
        )
        for month in months:
            (self._month(month) / f"version={version}").mark_finished()

    def _month(self, month: str) -> Location:
        return self.location / f"{MONTH_COL}={valid_month(month)}"

    def _latest(self, months: Sequence[str]) -> list[Location]:
        return [
            month_dir / f"version={max(map(int, versions))}"
            for month_dir in map(self._month, months)
            if (versions := month_dir.finished_partitions("version"))
        ]
