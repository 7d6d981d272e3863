"""Order-dependent operations on groups too large for a single window partition."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from cablake.operators.joins import Lookup
from cablake.session import get_shuffle_partitions
from cablake.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
    range_filter: Column | None = None,
) -> DataFrame:
    """Add ``<weight>_so_far`` and ``<weight>_total`` for each weight column, within each group.

    Rows tied on ``order_col`` share a running total, and ``group_cols`` must not contain nulls.
    Rows are range-partitioned evenly regardless of group size; each range is summed independently
    and offset by the totals of the preceding ranges.

    ``range_filter`` selects ranges by their own sum (``<weight>``), the sum of the preceding ranges
    (``<weight>_so_far``) and the group total (``<weight>_total``). Rows in other ranges are dropped
    without being repartitioned again.
    """
    # Spark samples to choose range boundaries, so materialize to give both reads the same ranges.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = Lookup(
        partitioned_df.groupBy(range_keys)
        .agg(*(F.sum(w).alias(w) for w in weight_cols))
        .select(
            *range_keys,
            *weight_cols,
            *(
                zeroifnull(F.sum(w).over(preceding_window)).alias(f"{w}_so_far")
                for w in weight_cols
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols),
        )
        .filter(lit(True) if range_filter is None else range_filter)
        .drop(*weight_cols)
    )
    range_window = Window.partitionBy(range_keys).orderBy(order_col)
    running_totals = {
        f"{w}_so_far": col(f"{w}_so_far") + F.sum(w).over(range_window)
        for w in weight_cols
    }
    return (
        offsets.join_to(partitioned_df, range_keys)
        # Hash partitioning would give some tasks several ranges and others none.
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Mapping[str, tuple[str, int]],
    count_as: str,
) -> DataFrame:
    """Return each group's row count and ``percentiles``, given as ``{name: (column, percent)}``.

    Uses the nearest-rank method: the p-th percentile of n values is at rank ``ceil(p * n / 100)``.
    Group and value columns must not contain nulls. Equal values are counted before the shuffle, and
    no task holds a whole group.
    """
    value_cols = sorted({column for column, _ in percentiles.values()})
    counts_df = (
        df.unpivot(list(group_cols), value_cols, "_column", "_value")
        .groupBy(*group_cols, "_column", "_value")
        .count()
    )
    running_count = col("count_so_far")

    def reaches_rank(position: Column, column: str, percent: int) -> Column:
        return (col("_column") == column) & (
            position * 100 >= col("count_total") * percent
        )

    def compute_percentile(column: str, percent: int) -> Column:
        return F.min(when(reaches_rank(running_count, column, percent), col("_value")))

    range_end = running_count + col("count")
    has_percentile = reduce(
        or_,
        (
            reaches_rank(range_end, *spec) & ~reaches_rank(running_count, *spec)
            for spec in percentiles.values()
        ),
    )
    ranked_df = with_running_totals(
        counts_df, [*group_cols, "_column"], "_value", ["count"], has_percentile
    )
    return ranked_df.groupBy(*group_cols).agg(
        F.max("count_total").alias(count_as),
        *(compute_percentile(*spec).alias(name) for name, spec in percentiles.items()),
    )


def with_overlapping_blocks(
    df: DataFrame, block: Column, overlap_block: Column
) -> DataFrame:
    """Replicate boundary rows so that a bounded lookback window can be partitioned by ``block``.

    ``overlap_block`` is the block of the last row whose window could include the current row:
    either the same block or the next. Rows near the end of a block are copied into the next one and
    flagged with ``is_lent``, so they can be dropped after the window is applied.
    """
    blocks = explode(array_distinct(array(block, overlap_block)))
    return df.withColumn("block", blocks).withColumn("is_lent", col("block") != block)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_as: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so a large group
    is never shuffled in full. For larger ``n``, pre-filter large groups.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(rank_as, rank).filter(col(rank_as) <= n)
