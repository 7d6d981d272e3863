"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from collections.abc import Callable, Iterator
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cablake.queries.sql import with_shared_ctes

TABLES = (
    "cab_trips",
    "reissued_trips",
    "text_trips",
    "zone_trips",
    "trip_corrections",
    "fare_requests",
    "city_zones",
    "cab_stands",
)


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each table in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(tables_dir, name)}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_pandas_df(source: str, tables_dir: str) -> pd.DataFrame:
    """Load an input table or a shared CTE, such as ``staged`` or ``plausible``, into pandas."""
    return run_sql(with_shared_ctes(f"SELECT * FROM {source}"), tables_dir).to_pandas()


def fetch_rows(columns: str, source: str, tables_dir: str) -> list[tuple]:
    """Like `fetch_pandas_df`, but return the selected columns as plain tuples."""
    result = run_sql(with_shared_ctes(f"SELECT {columns} FROM {source}"), tables_dir)
    return [tuple(row.values()) for row in result.to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and unordered rows. Floats match to 1e-8; null is not NaN."""
    actual = actual_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-8, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = non_float_cols + [
        column.cast(pa.float32(), safe=False) for column in float_cols
    ]
    key_table = pa.table(sort_keys, names=[str(i) for i in range(len(sort_keys))])
    return table.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes written while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before


def measure_sort_spill_bytes(
    spark: SparkSession, action: Callable[[], object], rows: int
) -> int:
    """Return the bytes spilled to disk by ``action`` with the spill threshold set to ``rows``."""
    context = spark.sparkContext._jsc.sc()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"

    def iter_stage_spills(after_stage_id: int) -> Iterator[tuple[int, int]]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        stages = stages_newest_first.iterator()
        while stages.hasNext() and (stage := stages.next()).stageId() > after_stage_id:
            yield stage.stageId(), stage.diskBytesSpilled()

    last_stage_id, _ = next(iter_stage_spills(-1), (-1, 0))
    context.conf().set(threshold_key, str(rows))
    try:
        action()
    finally:
        context.conf().remove(threshold_key)
    return sum(spilled_bytes for _, spilled_bytes in iter_stage_spills(last_stage_id))
