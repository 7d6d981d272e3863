"""Helpers to read, write and inspect tables, and to create DataFrames from local rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cablake.schemas import MONTH_COL
from cablake.sources.storage import Location


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(base_dir, name))


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def replace_table(location: Location, df: DataFrame) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` and read it back."""
    df.write.parquet(location.uri, mode="overwrite")
    return location.spark.read.schema(df.schema).parquet(location.uri)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the query plan's input files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        node.relation().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )


def is_table_projection(df: DataFrame) -> bool:
    """Return whether every column comes unchanged from a single source table."""
    plan = df._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    return leaves.size() == 1 and plan.outputSet().subsetOf(leaves.head().outputSet())


def list_source_months(df: DataFrame) -> list[str]:
    """Return the distinct source months in ``df`` in ascending order."""
    return sorted(row[MONTH_COL] for row in df.select(MONTH_COL).distinct().collect())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the plan, so no Python worker starts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema that Spark can optimize away."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
