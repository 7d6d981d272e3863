"""Parquet deliveries for the raw layer, read without a fixed schema so mismatches stay visible."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cablake.schemas import MONTH_COL
from cablake.sources.footers import group_files_by_schema
from cablake.sources.monthly import valid_month
from cablake.sources.storage import literal_path
from cablake.sources.tables import list_source_months


@dataclass(frozen=True)
class Delivery:
    """Source files for one or more months.

    ``content`` has exactly the columns of the monthly files; ``rows`` adds ``source_month``.
    """

    name: str
    months: tuple[str, ...]
    content: DataFrame
    rows: DataFrame

    def only(self, months: Collection[str]) -> "Delivery":
        """Return a copy of this delivery with its month list filtered to ``months``."""
        return replace(
            self, months=tuple(month for month in self.months if month in months)
        )

    def schemas(self) -> list[StructType]:
        """Return the schema of ``content``, plus each distinct file schema if the files differ.

        Spark infers a table's schema from one part file and reads columns missing from the others
        as null, so every file's footer is checked.
        """
        spark = self.content.sparkSession
        files_by_schema = group_files_by_schema(
            spark, [unquote(uri) for uri in self.content.inputFiles()]
        )
        dfs = [self.content]
        if len(files_by_schema) > 1:
            sample_paths = (
                literal_path(files[0]) for files in files_by_schema.values()
            )
            dfs += [spark.read.parquet(path).drop(MONTH_COL) for path in sample_paths]
        return [df.schema for df in dfs]


def read_monthly_file(spark: SparkSession, path: str, month: str) -> Delivery:
    """Read one month's delivery from a Parquet file or a directory of part files."""
    df = spark.read.parquet(path)
    return Delivery(
        path, (valid_month(month),), df, df.withColumn(MONTH_COL, lit(month))
    )


def read_archive(spark: SparkSession, path: str, name: str | None = None) -> Delivery:
    """Read a Parquet table that combines same-schema monthly files and has a ``source_month`` column."""
    df = spark.read.parquet(path)
    return Delivery(name or path, tuple(list_source_months(df)), df.drop(MONTH_COL), df)
