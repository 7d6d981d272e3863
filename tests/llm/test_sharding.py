"""Test shard assignment and the balance and stability of the shard lookup table."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from cablake.llm import queries
from cablake.llm.sharding import assign_shards, build_lookup_table, write_shards
from cablake.sources.tables import create_local_df
from tests.comparison import get_physical_plan
from tests.llm.builders import make_documents, read_rows, with_colliding_columns


@pytest.mark.parametrize(
    ("shards", "size"), [(1, 2), (7, 7), (10, 1009), (256, 65_537)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_lookup_table(shards, size))
    assert slot_counts.keys() == set(range(shards))
    assert set(slot_counts.values()) <= {size // shards, size // shards + 1}


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    before = build_lookup_table(50)
    after = build_lookup_table([n for n in reversed(range(50)) if n != 17])
    num_reassigned = sum(
        old != new for old, new in zip(before, after, strict=True) if old != 17
    )
    assert 17 not in after
    assert num_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [(4, 100), (0, 7), (8, 7), (1, 1), (2, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_shard_count_or_size(shards, size):
    with pytest.raises(ValueError, match="table"):
        build_lookup_table(shards, size)


def test_equal_keys_including_nulls_map_to_same_shard_regardless_of_other_columns(
    spark,
):
    rows = [(1, "a"), (1, None), (None, ""), (None, "b" * 100_000)]
    docs = with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    sharded_df = assign_shards(docs.withColumn("Shard", lit(-1)), 5, table_size=101)
    assert sharded_df.columns == [*docs.columns, "slot", "shard"]
    assert sharded_df.count() == 4
    assert sharded_df.select("doc_id", "shard").distinct().count() == 2
    assert assign_shards(make_documents(spark, []), 5).collect() == []


def test_written_shards_are_balanced_and_complete(spark, tmp_path):
    path = str(tmp_path / "shards")
    write_shards(assign_shards(spark.range(40_000).toDF("doc_id"), 8), path)
    shard_sizes = dict(spark.read.parquet(path).groupBy("shard").count().collect())
    assert sum(shard_sizes.values()) == 40_000
    assert shard_sizes == pytest.approx(dict.fromkeys(range(8), 5_000), rel=0.05)


def test_document_shards_matches_lookup_table_without_python_udfs_or_shuffle(
    spark, sample_tables
):
    sharded_df = queries.document_shards(spark, sample_tables())
    lookup_table = build_lookup_table(256)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|hashpartitioning", get_physical_plan(sharded_df)
    )
    result = sharded_df.collect()
    assert len(result) == len(read_rows(sample_tables(), "documents"))
    assert all(row.shard == lookup_table[row.slot] for row in result)


def test_document_shards_reads_from_shards_containing_full_documents(
    spark, sample_tables
):
    sharded_df = queries.document_shards(spark, sample_tables())
    (output_dir,) = {path.partition("/shard=")[0] for path in sharded_df.inputFiles()}
    shard_by_doc_id = dict(sharded_df.select("doc_id", "shard").collect())
    input_rows = read_rows(sample_tables(), "documents")
    expected = Counter(
        (*row.values(), shard_by_doc_id[row["doc_id"]]) for row in input_rows
    )
    assert Counter(map(tuple, spark.read.parquet(output_dir).collect())) == expected
