"""Helpers for adding columns to arbitrary DataFrames without name collisions."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cablake.llm.arrays import lengths_to_offsets, chunk_slices

# Tasks process rows in chunks of this many bytes to bound memory usage.
PIECE_BYTES = 2**20
# Operations that benefit from more text per call process a whole batch as one chunk.
BATCH_BYTES = 3 * 2**20
LARGE_CHUNK_BYTES = BATCH_BYTES + PIECE_BYTES
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already set.

    Spark's default of 10,000 rows means tens of megabytes of text, and each task holds several
    copies off-heap. The setting is read at execution time, so it cannot be restored afterwards.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def text_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_arrow_columns(
    rows: DataFrame,
    input_cols: Sequence[Column],
    compute: Callable[..., Mapping[str, object]],
    schema: str,
    chunk_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` takes one Arrow array per input column and returns the new columns by name. The
    first input must be a binary or list column, and its lengths determine the chunk boundaries.
    Only ``input_cols`` are transferred from the JVM to Python.
    """
    use_small_batches(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first_input = batch.field(0)
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(first_input.type)
                else pc.binary_length
            )
            for chunk in chunk_slices(
                lengths_to_offsets(length_fn(first_input).fill_null(0).to_numpy()),
                chunk_bytes,
            ):
                columns = compute(*batch[chunk].flatten())
                yield pa.record_batch(dict(columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it in downstream filters.
    compute_udf = arrow_udf(compute_chunks, spark_schema).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"source_{i}") for i, column in enumerate(input_cols))
    )
    temp_col = unique_column_name(rows, "computed")
    output_cols = {name: col(temp_col)[name] for name in spark_schema.names}
    return (
        rows.withColumn(temp_col, compute_udf(input_struct))
        .drop(*output_cols)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def wrap_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in extra_cols.items())
    )


def unwrap_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo `wrap_rows`, keeping ``extra_cols`` in place of any columns with the same names."""
    original_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a bucket in ``[0, num_buckets)`` that is stable across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
