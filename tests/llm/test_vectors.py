"""Test nearest-neighbour search and near-duplicate vector detection against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from cablake.llm import queries
from cablake.llm.binary_codes import Quantiser, normalize_rows
from cablake.llm.neighbours import build_graph, search
from cablake.llm.similar_vectors import find_near_duplicate_vectors
from cablake.sources.tables import create_local_df
from tests.builders import INF, NAN
from tests.llm.builders import (
    embeddings,
    label_components,
    read_rows,
    with_colliding_columns,
)

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [-INF, 1.0]]


def exact_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> set[tuple[int, int]]:
    rankings = (
        (query_id, np.argsort(-vectors @ vectors[query_id], kind="stable"))
        for query_id in query_ids
    )
    return {
        (query_id, vec_id)
        for query_id, order in rankings
        for vec_id in order[order != query_id][:k].tolist()
    }


def test_graph_search_has_high_recall_on_unnormalized_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((12_000, 24)) * rng.uniform(0.5, 2, (12_000, 1))
    vectors_df = embeddings(spark, vectors.tolist())
    graph = build_graph(vectors_df, degree=12)
    assert graph.links.filter("size(neighbours) = 12").count() == len(vectors)

    result = search(
        graph, vectors_df.filter("vec_id % 50 = 0"), 10, beam=24, skip_own_id=True
    ).collect()
    ground_truth = exact_neighbours(vectors, range(0, len(vectors), 50), 10)
    assert len(result) == len(ground_truth)
    assert len(
        {(row.query_id, row.vec_id) for row in result} & ground_truth
    ) >= 0.95 * len(ground_truth)
    expected_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in result]
    assert [row.score for row in result] == pytest.approx(expected_scores, rel=1e-12)


def test_search_orders_ties_and_duplicates_by_id_and_skips_invalid_vectors(spark):
    valid_vectors = [
        [1.0, 0.0],
        [1.0, 5.0],
        [1.0, 0.0],
        [1.0],
        [-1.0, 0.0],
        *[[1.0, 0.0]] * 40,
    ]
    rows = [
        *enumerate(valid_vectors + INVALID_VECTORS),
        (1, [1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_colliding_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<float>")
    )
    graph = build_graph(vectors_df)
    result_df = search(
        graph,
        vectors_df.filter("vec_id IN (0, 4, 44) OR vec_id > 44"),
        3,
        skip_own_id=True,
    )
    assert sorted(result_df.collect()) == [
        *((0, rank, rank, 1) for rank in (1, 2, 3)),
        *((4, rank, rank - 1, -1) for rank in (1, 2, 3)),
        *((44, rank, rank - 1, 1) for rank in (1, 2, 3)),
    ]
    assert search(graph, vectors_df.filter("vec_id = 1"), 100).count() == len(
        valid_vectors
    )
    assert search(graph, embeddings(spark, []), 3).collect() == []


def test_empty_index_returns_no_neighbours(spark):
    graph = build_graph(embeddings(spark, []))
    assert search(graph, embeddings(spark, [[1.0, 2.0]]), 3).collect() == []


def test_nearest_embeddings_recall_on_sample_data(spark, sample_tables):
    rows = sorted(
        read_rows(sample_tables("0.1"), "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result = queries.nearest_embeddings(spark, sample_tables("0.1")).collect()
    ground_truth = exact_neighbours(vectors, range(0, len(rows), 20), 20)
    assert len(
        {(row.query_id, row.vec_id) for row in result} & ground_truth
    ) >= 0.95 * len(ground_truth)


@pytest.mark.parametrize("cosine", [0.0, 0.95])
def test_cosine_estimates_are_unbiased_with_predicted_standard_deviation(cosine):
    pair = np.array([[1, 0, 0], [cosine, np.sqrt(1 - cosine**2), 0]])
    rng, z_scores = np.random.default_rng(0), []
    for _ in range(1_500):
        quantiser = Quantiser.at_random(3, rng)
        codes = pa.table(quantiser.encode(pair))
        error = quantiser.estimate(codes[:1], codes[1:]) - cosine
        z_scores.append(
            (error / quantiser.deviation(codes[:1], codes[1:], cosine)).item()
        )
    assert np.mean(z_scores) == pytest.approx(0, abs=0.08)
    assert np.std(z_scores) == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize("block_vectors", [512, 16])
def test_links_and_components_match_brute_force_for_clusters_chains_and_duplicates(
    spark, block_vectors
):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((300, 32))
    cluster = centres[0] + 0.22 * rng.standard_normal((120, 32))
    chain = [np.cos(n / 5) * centres[1] + np.sin(n / 5) * centres[2] for n in range(12)]
    mixed_density_cluster = (
        centres[5] + rng.standard_normal((150, 32)) * rng.random((150, 1)) / 3
    )
    duplicates = [
        *cluster[[0] * 30],
        *mixed_density_cluster[:20],
        *centres[3:5] * [[1e200], [-1]],
    ]
    vectors = rng.permutation(
        np.vstack([centres, cluster, chain, mixed_density_cluster, duplicates])
    )
    unit_vectors = normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    labels = label_components(range(len(unit_vectors)), np.argwhere(adjacency).tolist())

    result_df = find_near_duplicate_vectors(
        embeddings(spark, vectors.tolist()), block_vectors=block_vectors
    )
    expected = [
        (n, adjacency[n].sum(), label, n == label) for n, label in labels.items()
    ]
    assert sorted(result_df.collect()) == expected


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr("cablake.llm.similar_vectors.paired_products", None)
    vectors = (
        np.arange(1, 17) + np.random.default_rng(0).standard_normal((20_000, 16)) / 1e6
    )
    result_df = find_near_duplicate_vectors(embeddings(spark, vectors.tolist()))
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (19_999, 0)
    ]


def test_centre_selection_covers_dense_clusters_of_all_sizes(spark, monkeypatch):
    def assert_no_pairs(left, left_indices, right, right_indices):
        if len(left_indices):
            raise AssertionError("pairs inside a tight group were recomputed")
        return np.empty(0)

    monkeypatch.setattr("cablake.llm.similar_vectors.paired_products", assert_no_pairs)
    rng = np.random.default_rng(0)
    sizes = np.arange(600, 1_400, 50)
    vectors = rng.standard_normal((len(sizes), 32)).repeat(sizes, axis=0)
    vectors += rng.standard_normal(vectors.shape) / 1e4
    result_df = find_near_duplicate_vectors(embeddings(spark, vectors.tolist()))
    components = sorted(result_df.groupBy("component_id", "n_links").count().collect())
    assert components == list(zip(sizes.cumsum() - sizes, sizes - 1, sizes))


def test_invalid_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        *[(20, [1.0, 0.0])] * 2,
        (21, [2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_colliding_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<float>")
    )
    singletons = [(n, 0, n, True) for n in range(2 * len(INVALID_VECTORS))]
    expected = [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    assert sorted(find_near_duplicate_vectors(vectors_df).collect()) == expected
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_link_counts_match_brute_force_on_sample_data(spark, sample_tables):
    rows = read_rows(sample_tables(), "embeddings")
    unit_vectors = normalize_rows(np.array([row["embedding"] for row in rows]))
    link_counts = ((unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1).tolist()
    result_df = queries.near_duplicate_embeddings(spark, sample_tables()).select(
        "vec_id", "n_links"
    )
    assert dict(result_df.collect()) == dict(
        zip((row["vec_id"] for row in rows), link_counts, strict=True)
    )
