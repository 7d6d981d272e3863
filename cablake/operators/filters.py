"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when

from cablake.sources.tables import is_table_projection


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on derived columns without predicate pushdown. Use when nearly all rows pass.

    Pushdown inlines a column's expression at every reference, which would repeat timestamp parsing
    and distance calculations while skipping little data. A generator that yields zero or one row
    gives the same result and is not pushed down. Stored columns have no expression to inline, so
    they use a plain filter that is pushed down to the scan.
    """
    if is_table_projection(df):
        return df.filter(condition)
    filter_generator = explode(when(condition, array(lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")
