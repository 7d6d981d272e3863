"""Test source mixing against hand-computed targets and a reference that sorts each source by hash."""

import re
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from cablake.llm import queries
from cablake.llm.mixing import MixConfig, build_mix, plan_mix
from cablake.sources.tables import create_local_df
from tests.comparison import get_physical_plan
from tests.llm.builders import read_rows, with_colliding_columns, split_words

SIZED = "doc_id long, source string, words long"
TEXTS = "doc_id long, source string, text string"


def get_mix_targets(spark, source_sizes: dict, config: MixConfig) -> dict:
    docs = create_local_df(
        spark, [(n, *source) for n, source in enumerate(source_sizes.items())], SIZED
    )
    return dict(
        plan_mix(docs, config, col("words")).select("source", "target").collect()
    )


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    # Of the 1,500-word budget, Z is capped below its share of 500, then null below 296; a, b and é split 1,200.
    source_sizes = {None: 140, "é": 400, "b": 250, "a": 200, "Z": 10}
    expected = {"Z": 20, "a": 300, "b": 150, "é": 750, None: 280}
    assert get_mix_targets(
        spark, source_sizes, queries.TRAINING_MIX_CONFIG
    ) == pytest.approx(expected)


def test_unlisted_sources_get_zero_target_even_if_budget_is_unmet(spark):
    config = MixConfig({"a": 3, None: 1, "empty": 9}, budget=1, max_epochs=1.5)
    source_sizes = {"a": 10, "b": 900, None: 20, "empty": 0}
    assert get_mix_targets(spark, source_sizes, config) == {
        "a": 15,
        "b": 0,
        None: 30,
        "empty": 0,
    }


def test_thresholds_select_nested_hash_ordered_prefixes_closest_to_target(spark):
    rng = Random(0)
    rows = [
        (n, "hot" if n % 9 else "cold", rng.randrange(1, 500)) for n in range(9_000)
    ]
    docs = create_local_df(spark, rows, SIZED)
    hashed_df = docs.withColumn(
        "hash", shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1)
    )
    previous_ids = set()
    for budget in (0.0503, 0.4101):
        plan_rows = (
            plan_mix(hashed_df, MixConfig([1, 8], budget), col("words"))
            .orderBy("hash")
            .collect()
        )
        for source in ("hot", "cold"):
            source_rows = [row for row in plan_rows if row.source == source]
            running_totals = list(
                accumulate((row.size for row in source_rows), initial=0)
            )
            cutoff = running_totals.index(
                min(
                    running_totals, key=lambda total: abs(total - source_rows[0].target)
                )
            )
            assert [row.copies for row in source_rows] == [1] * cutoff + [0] * (
                len(source_rows) - cutoff
            )
        selected_ids = {row.doc_id for row in plan_rows if row.copies}
        assert previous_ids < selected_ids
        previous_ids = selected_ids


def test_edge_case_rows_are_mixed_unchanged(spark):
    rows = [(1, None, None), (2, "", ""), (None, "a", "x\ty\u00a0z")]
    rows += [(3, "a", "w " * 50_000)] * 2
    docs = with_colliding_columns(create_local_df(spark, rows, TEXTS))
    two_epoch_config = MixConfig([1], budget=2, max_epochs=2)
    plan_df = plan_mix(docs, two_epoch_config).orderBy("size").select("size", "taken")
    assert plan_df.collect() == [(0, 0), (0, 0), (2, 4), *[(50_000, 100_000)] * 2]
    assert Counter(build_mix(docs, two_epoch_config).collect()) == Counter(
        docs.where("source = 'a'").collect() * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        build_mix(
            create_local_df(spark, [], TEXTS), queries.TRAINING_MIX_CONFIG
        ).collect()
        == []
    )


def test_source_mix_meets_targets_without_python_udfs(spark, sample_tables):
    docs = read_rows(sample_tables("0.01"), "documents")
    plan_df = queries.source_mix(spark, sample_tables("0.01"))
    assert not re.search("Python|Arrow|Pandas|RDD|Sort", get_physical_plan(plan_df))
    result = plan_df.collect()
    word_counts = {row["doc_id"]: len(split_words(row["text"])) for row in docs}
    assert {row.doc_id: row.size for row in result} == word_counts
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)
    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(word_counts.values()))
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
