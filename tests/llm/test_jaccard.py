"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cablake.llm import queries
from cablake.llm.arrays import Ragged
from cablake.llm.jaccard import JaccardJoin
from cablake.llm.prefix_tree import PrefixTree
from cablake.sources.tables import create_local_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    label_components,
    read_rows,
    with_colliding_columns,
    split_words,
)


def shingles(text: str | None, width: int = 5) -> set:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(
    shingle_sets: dict[int, set], percent: int = 80
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]


def expected_components(texts: dict, percent: int = 80, width: int = 5) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    labels = label_components(shingle_sets, find_similar_pairs(shingle_sets, percent))
    return sorted(
        (doc_id, len(doc_shingles), labels[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "two", "three"])
    return " ".join(words)


small_sets = st.lists(
    st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=12
)


@given(small_sets, small_sets, st.sampled_from([30, 50, 80, 100]))
@settings(deadline=None)
def test_prefix_tree_search_matches_brute_force(indexed_sets, probe_sets, percent):
    def pack_sets(sets):
        sizes = np.array([len(items) for items in sets])
        return (
            Ragged.of_lengths(np.concatenate([sorted(items) for items in sets]), sizes),
            sizes,
        )

    matches = PrefixTree(*pack_sets(indexed_sets)).similar(
        *pack_sets(probe_sets), percent
    )
    assert sorted(map(tuple, matches.T.tolist())) == [
        (a, b, len(left & right))
        for (a, left), (b, right) in product(
            enumerate(indexed_sets), enumerate(probe_sets)
        )
        if 100 * len(left & right) >= percent * len(left | right)
    ]


def test_components_handle_short_empty_long_and_borderline_texts(spark):
    base_words = make_text(1, 104).split()
    long_text = make_text(2, 60_000)
    borderline_texts = [
        " ".join(base_words),
        " ".join(base_words[:84]),
        " ".join(base_words[-83:]),
    ]
    short_texts = [
        "A b",
        "a\tB\n",
        "a b c",
        "b a",
        "a a a a a a a",
        "a a a a a",
        "É",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *borderline_texts,
        *short_texts,
        long_text,
        mutate_text(long_text, 0, 500),
    ]
    result = sorted(JaccardJoin(make_documents(spark, texts)).components().collect())
    assert result == expected_components(dict(enumerate(texts)))
    first_id = texts.index(borderline_texts[0])
    assert [row.component_id for row in result[first_id : first_id + 3]] == [
        first_id,
        first_id,
        first_id + 2,
    ]


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (55, 2)])
def test_splitting_groups_into_blocks_preserves_all_pairs(spark, percent, width):
    texts = [mutate_text(make_text(n % 2, 110), n, n % 5) for n in range(120)]
    join = JaccardJoin(make_documents(spark, texts), percent, width, block_sets=4)
    texts_by_id = dict(enumerate(texts))
    assert sorted(join.components().collect()) == expected_components(
        texts_by_id, percent, width
    )

    representatives = {
        row.doc_id: row.representative for row in join.membership().collect()
    }
    assert representatives == {
        doc_id: texts.index(text) for doc_id, text in texts_by_id.items()
    }
    sets = {
        doc_id: shingles(texts[doc_id], width) for doc_id in representatives.values()
    }
    assert sorted(join.pairs().collect()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in find_similar_pairs(sets, percent)
    ]


def test_documents_sharing_a_passage_are_grouped_by_overall_similarity(spark):
    passage = make_text(0, 104).split()
    rng = Random(0)
    texts = [
        " ".join(
            [
                *passage[rng.randrange(12) :],
                make_text(n % 140 + 1, rng.randrange(2, 26)),
            ]
        )
        for n in range(160)
    ]
    components_df = JaccardJoin(make_documents(spark, texts), block_sets=3).components()
    assert sorted(components_df.collect()) == expected_components(
        dict(enumerate(texts))
    )


def test_transitive_near_duplicates_form_one_component(spark):
    words = make_text(3, 400).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    Random(0).shuffle(texts)
    components_df = JaccardJoin(make_documents(spark, texts)).components()
    assert {row.component_id for row in components_df.collect()} == {0}


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    text_a = make_text(1, 200)
    text_b = make_text(2, 200)
    rows = [
        (7, text_a),
        (3, mutate_text(text_a, 0, 1)),
        (5, text_b),
        (5, text_b),
        (None, text_a),
        (9, None),
    ]
    docs = with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = JaccardJoin(docs).deduplicated()
    assert deduplicated_df.columns == docs.columns
    expected = [(*row, "mine") for row in (rows[4], rows[1], rows[2], rows[5])]
    assert (
        deduplicated_df.orderBy("doc_id").select("doc_id", "text", "digest").collect()
        == expected
    )


def test_empty_input_returns_no_components_or_pairs(spark):
    join = JaccardJoin(make_documents(spark, []))
    assert join.components().collect() == join.pairs().collect() == []


def test_near_duplicate_documents_matches_brute_force_on_sample_data(
    spark, sample_tables
):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_tables(), "documents")
    }
    result = queries.near_duplicate_documents(spark, sample_tables()).collect()
    assert sorted(result) == expected_components(texts)
