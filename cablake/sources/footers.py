"""Group Parquet files by schema using only their footers, without reading any rows."""

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf, collect_list

from cablake.sources.storage import Location
from cablake.sources.tables import create_local_df

# Number of footers read concurrently on the driver, or sequentially by one task.
FOOTERS_PER_READER = 32


def group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> dict[str | None, list[str]]:
    """Group files by their footer schema, with non-Parquet files under the key None.

    Large file lists are read on the executors. Small lists, and files that are only accessible
    through Hadoop connectors, are read on the driver.
    """
    files_by_schema = defaultdict(list)
    if len(files) > FOOTERS_PER_READER:
        files_by_schema.update(_read_on_executors(spark, files))
        files = files_by_schema.pop(None, [])
    with ThreadPoolExecutor(FOOTERS_PER_READER) as pool:
        schemas = pool.map(lambda file: Location(spark, file).parquet_columns(), files)
        for file, schema in zip(files, schemas, strict=True):
            files_by_schema[schema].append(file)
    return dict(files_by_schema)


def _read_on_executors(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[str | None, list]]:
    def read_footer_schema(file: str) -> str | None:
        try:
            fields = pq.read_schema(file.removeprefix("file:"))
        except (OSError, pa.ArrowException):
            return None
        return ", ".join(f"{field.name!r} {field.type}" for field in fields)

    @arrow_udf("string")
    def read_schema_udf(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_footer_schema, paths.to_pylist()), pa.string())

    files_df = create_local_df(spark, [(file,) for file in files], "file string")
    repartitioned_df = files_df.repartition(len(files) // FOOTERS_PER_READER + 1)
    schemas_df = repartitioned_df.withColumn("layout", read_schema_udf("file"))
    return schemas_df.groupBy("layout").agg(collect_list("file")).collect()
