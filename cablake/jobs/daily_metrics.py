"""Daily metrics table across all months, updated incrementally as each new month is merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cablake.plans.analyst import update_daily_sums
from cablake.schemas import DAILY_METRICS_SCHEMA, DAILY_SUMS_SCHEMA, MONTH_COL
from cablake.sources.storage import Location
from cablake.sources.tables import create_empty_df, create_local_df

_LEDGER_SCHEMA = f"{MONTH_COL} string"


class DailyMetrics:
    """Metrics per date and time bin, with running sums so late-arriving trips can update past days.

    The table has only four rows per date, so each merge writes a full new version along with a
    ledger of the months it covers. A version is committed only after both writes complete, so an
    interrupted merge can be retried without double-counting a month.
    """

    def __init__(self, location: Location):
        self._location = location
        self._spark = location.spark

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._sums(self._version()).select(DAILY_METRICS_SCHEMA.names)

    def merged_months(self) -> list[str]:
        """Return the source months included in the current version."""
        if not (version := self._version()):
            return []
        ledger = self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            self._path(version, "months")
        )
        return sorted(row[MONTH_COL] for row in ledger.collect())

    def merge(self, staged: DataFrame, months: Sequence[str]) -> list[str]:
        """Merge and return the ``months`` not yet in the table, reading only their trips."""
        merged = self.merged_months()
        if new_months := sorted(set(months) - set(merged)):
            trips = staged.filter(col(MONTH_COL).isin(new_months))
            self._publish(
                update_daily_sums(self._sums(self._version()), trips),
                merged + new_months,
            )
        return new_months

    def rebuild(self, staged: DataFrame) -> None:
        """Recompute all merged months to pick up reissued or corrected data."""
        merged = self.merged_months()
        self._publish(
            update_daily_sums(
                self._sums(0), staged.filter(col(MONTH_COL).isin(merged))
            ),
            merged,
        )

    def _publish(self, sums: DataFrame, months: Sequence[str]) -> None:
        version = self._version() + 1
        ledger = create_local_df(
            self._spark, [(month,) for month in months], _LEDGER_SCHEMA
        )
        sums.drop("is_changed").write.parquet(
            self._path(version, "sums"), mode="overwrite"
        )
        ledger.coalesce(1).write.parquet(
            self._path(version, "months"), mode="overwrite"
        )
        self._folder(version).mark_finished()

    def _sums(self, version: int) -> DataFrame:
        if not version:
            return create_empty_df(self._spark, DAILY_SUMS_SCHEMA)
        return self._spark.read.schema(DAILY_SUMS_SCHEMA).parquet(
            self._path(version, "sums")
        )

    def _version(self) -> int:
        return max(map(int, self._location.finished_partitions("version")), default=0)

    def _folder(self, version: int) -> Location:
        return self._location / f"version={version}"

    def _path(self, version: int, subdir: str) -> str:
        return (self._folder(version) / subdir).uri
