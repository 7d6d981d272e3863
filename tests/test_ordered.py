"""Tests that distributed ordered operators match the result of a single window or sort."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from cablake.operators.ordered import (
    exact_percentiles,
    with_overlapping_blocks,
    with_running_totals,
)
from cablake.session import default_settings
from cablake.sources.tables import create_local_df


@pytest.fixture
def rows(spark):
    """Heavily skewed groups containing tied values, with AQE partition coalescing disabled."""
    rng = Random(1)
    groups = ["hot"] * 600 + ["warm"] * 50 + ["pair"] * 2 + ["single"]
    records = [
        (group, rng.randrange(-50, 150) / 4, rng.randrange(5)) for group in groups
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_local_df(
            spark, records, "name string, value double, weight bigint"
        )


def test_running_totals_accumulate_across_range_partitions(rows):
    group_window = Window.partitionBy("name")
    expected = rows.select(
        "*",
        F.sum("weight").over(group_window.orderBy("value")).alias("weight_so_far"),
        F.sum("weight").over(group_window).alias("weight_total"),
    )
    totals = with_running_totals(rows, ["name"], "value", ["weight"])
    assert Counter(totals.select(expected.columns).collect()) == Counter(
        expected.collect()
    )


def test_exact_percentiles_use_nearest_rank(rows):
    percents = (1, 10, 50, 99, 100)
    result = exact_percentiles(
        rows, ["name"], {f"p{p}": ("value", p) for p in percents}, "size"
    )
    records = rows.collect()
    expected = set()
    for name in {record.name for record in records}:
        sorted_values = sorted(
            record.value for record in records if record.name == name
        )
        percentiles = (
            sorted_values[math.ceil(percent * len(sorted_values) / 100) - 1]
            for percent in percents
        )
        expected.add((name, len(sorted_values), *percentiles))
    assert set(result.collect()) == expected


def test_overlap_rows_let_window_span_block_boundaries(spark):
    id_col = col("id")
    own_block = floor(id_col / 10)
    overlap_block = floor((id_col + 2) / 10)
    blocks = with_overlapping_blocks(spark.range(30), own_block, overlap_block)
    trailing_window = Window.partitionBy("block").orderBy(id_col).rowsBetween(-2, 0)
    sums = blocks.withColumn("total", F.sum(id_col).over(trailing_window)).filter(
        ~col("is_lent")
    )
    expected = [(n, sum(range(max(n - 2, 0), n + 1))) for n in range(30)]
    assert sorted(sums.select("id", "total").collect()) == expected
