"""Approximate nearest neighbours by inner product, using an NN-descent graph and beam search.

Vectors are hash-partitioned into segments small enough for one task to search. Each segment's graph
is refined by iterative joins, on the principle that a neighbour's neighbour is likely a neighbour
(Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction"): every vector is sent to
its adjacent vectors (pivots), vectors that share a pivot are compared pairwise, and each keeps its
top-scoring candidates. Every iteration is checkpointed. A search traverses the graph of every
segment and merges the results.

Invalid vectors are excluded from both the index and the queries; see `deduplicate_by_id`. Exact
duplicates are indexed once and returned under all their ids. Other columns are ignored, and an
empty index or query set returns no rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    collect_list,
    desc,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from cablake.llm.arrays import (
    Ragged,
    run_start_mask,
    concat_ranges,
    find_runs,
    splitmix64,
)
from cablake.llm.columns import hash_bucket
from cablake.llm.vectors import (
    Embeddings,
    to_matrix,
    deduplicate_by_id,
    paired_products,
)
from cablake.operators.joins import Lookup
from cablake.operators.ordered import top_n_per_group
from cablake.sources.scratch import IterationCheckpointer, materialize

MIN_SEGMENTS = 8
# Recall drops as segments grow, so limiting the segment size puts a lower bound on recall.
SEGMENT_VECTORS = 2**14
# Number of blocks that a segment's pivots are hashed into. A vector is sent to each block once.
PIVOT_BLOCKS = 2
# Number of queries that one task runs against a segment.
BLOCK_QUERIES = 2**15
# Each edge is packed into a uint64: two segment-local indices and the high bits of the score.
INDEX_BITS = 17
SCORE_BITS = 64 - 2 * INDEX_BITS


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph. ``links`` persists each distinct vector's ``neighbours`` and ``scores``."""

    embeddings: Embeddings
    links: DataFrame
    segments: int
    degree: int


def build_graph(
    df: DataFrame, degree: int = 32, tolerance: float = 0.1
) -> NeighbourGraph:
    """Build the k-NN graph, iterating until at most a ``tolerance`` fraction of edges changes."""
    embeddings = Embeddings(df)
    num_segments = max(MIN_SEGMENTS, -(-embeddings.count // SEGMENT_VECTORS))

    # Seed the first iteration with random pivot assignments.
    num_pivots = max(1, embeddings.count // num_segments // (3 * degree // 2))
    initial_pivots = array(
        *(hash_bucket(num_pivots, "vec_id", lit(n)) + n * num_pivots for n in range(6))
    )
    graph = embeddings.distinct.select(
        "vec_id",
        "vector",
        array().cast("array<long>").alias("neighbours"),
        array().cast("array<double>").alias("scores"),
    )
    linked_df = graph.withColumn("linked", initial_pivots.cast("array<long>"))
    checkpointer = IterationCheckpointer(df.sparkSession)
    while True:
        graph = checkpointer.store(
            _refine_graph(graph, linked_df, num_segments, embeddings.dimensions, degree)
        )
        num_new, num_edges = graph.agg(F.sum("new"), F.sum(size("neighbours"))).first()
        graph = graph.drop("new")
        if not num_new or num_new <= tolerance * num_edges:
            return NeighbourGraph(embeddings, graph, num_segments, degree)
        linked_df = _with_reverse_neighbours(graph, degree)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    skip_own_id: bool = False,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for each query's top ``k``.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. Ties are broken by the smaller id.
    A wider ``beam`` improves recall.
    """
    valid_queries = materialize(deduplicate_by_id(queries).filter("vector IS NOT NULL"))
    num_blocks = valid_queries.count() // BLOCK_QUERIES + 1
    dimensions = graph.embeddings.dimensions
    limit = k + skip_own_id

    def search_segment(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_segment(nodes, query_block, dimensions, limit, max(beam, limit))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
        replicated = df.withColumn(
            bucket_col, hash_bucket(num_buckets, "vec_id")
        ).withColumn(replica_col, replica_ids)
        return replicated.groupBy("segment", "block")

    nodes = _with_reverse_neighbours(graph.links, graph.degree).select(
        "vec_id", "vector", "linked"
    )
    matches = (
        group_by_tile(nodes, "segment", graph.segments, "block", num_blocks)
        .cogroup(
            group_by_tile(valid_queries, "block", num_blocks, "segment", graph.segments)
        )
        .applyInArrow(search_segment, "query_id long, original long, score double")
    )
    duplicates = graph.embeddings.listing.filter("copies > 1").select(
        "original", "vec_id"
    )
    duplicate_lookup = Lookup(
        top_n_per_group(duplicates, ["original"], ["vec_id"], limit).drop("rank")
    )
    matches = duplicate_lookup.join_to(matches, ["original"], "left").selectExpr(
        "query_id", "coalesce(vec_id, original) AS vec_id", "score"
    )
    if skip_own_id:
        matches = matches.filter("vec_id != query_id")
    top_matches = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _with_reverse_neighbours(graph: DataFrame, degree: int) -> DataFrame:
    """Add ``linked``, the union of a vector's neighbours and its nearest reverse neighbours."""
    edges = graph.selectExpr(
        "vec_id AS source", "inline(arrays_zip(neighbours, scores))"
    )
    # Edges never cross segments, so the segment size bounds the collected lists.
    nearest_first = sort_array(collect_list(struct("scores", "source")), asc=False)
    sources = edges.groupBy(F.col("neighbours").alias("vec_id")).agg(
        F.slice(nearest_first["source"], 1, degree).alias("sources")
    )
    linked = array_union("neighbours", coalesce("sources", array()))
    return graph.join(sources.hint("merge"), "vec_id", "left").withColumn(
        "linked", linked
    )


def _refine_graph(
    graph: DataFrame,
    linked_df: DataFrame,
    num_segments: int,
    dimensions: int,
    degree: int,
) -> DataFrame:
    """Run one NN-descent iteration, comparing vectors that share a pivot in ``linked``."""

    def pivot_block(pivot: Column | str) -> Column:
        return hash_bucket(PIVOT_BLOCKS, pivot, lit("block"))

    def compare(candidates: pa.Table) -> pa.Table:
        return _compare_candidates(candidates, dimensions, degree)

    def merge(block: pa.Table) -> pa.Table:
        return _merge_candidates(block, degree)

    segment = hash_bucket(num_segments, "vec_id")
    candidates = linked_df.withColumn(
        "block", explode(lit(list(range(PIVOT_BLOCKS))))
    ).select(
        segment.alias("segment"),
        "block",
        "vec_id",
        "vector",
        coalesce(get("scores", degree - 1), lit(float("-inf"))).alias("worst"),
        F.filter("linked", lambda pivot: pivot_block(pivot) == F.col("block")).alias(
            "hosts"
        ),
    )
    adjacency_schema = "vec_id long, neighbours array<long>, scores array<double>"
    proposals = candidates.groupBy("segment", "block").applyInArrow(
        compare, adjacency_schema
    )
    return (
        graph.unionByName(proposals, allowMissingColumns=True)
        .withColumns({"segment": segment, "block": pivot_block("vec_id")})
        .groupBy("segment", "block")
        .applyInArrow(
            merge,
            f"{adjacency_schema}, vector {dict(graph.dtypes)['vector']}, new long",
        )
    )


def _compare_candidates(candidates: pa.Table, dimensions: int, degree: int) -> pa.Table:
    """Return each candidate's top matches among the candidates that share a pivot with it."""
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    vectors = to_matrix(candidates["vector"], dimensions)
    thresholds = np.append(candidates["worst"].to_numpy(), np.inf)
    pivots = Ragged.of_lists(candidates["hosts"])
    order = np.lexsort([splitmix64(ids[pivots.owners] + pivots.values), pivots.values])

    # Split each pivot's candidates into bounded groups, so hub nodes cost no more per candidate.
    slots = concat_ranges(0, find_runs(pivots.values[order])[1]) % (2 * degree)
    groups = np.full(((slots == 0).sum(), slots.max(initial=0) + 1), -1)
    groups[np.cumsum(slots == 0) - 1, slots] = pivots.owners[order]

    top_edges = np.empty(0, np.uint64)
    for batch in np.array_split(groups, groups.size * max(dimensions, 64) // 2**21 + 1):
        batch_vectors = vectors[batch]
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        src, dst = np.broadcast_arrays(batch[:, :, None], batch[:, None, :])
        is_better = (scores > thresholds[batch][:, :, None]) & (dst >= 0) & (src != dst)
        new_edges = _pack_edges(src[is_better], dst[is_better], scores[is_better])
        top_edges = _top_k_edges(np.concatenate([top_edges, new_edges]), degree)
    return _build_adjacency_lists(
        top_edges, ids, np.unique(top_edges >> 64 - INDEX_BITS)
    )


def _merge_candidates(block: pa.Table, degree: int) -> pa.Table:
    """Merge proposed edges (rows with a null vector) into each node's adjacency list."""
    nodes = block.drop_null().sort_by("vec_id")
    ids = np.union1d(block["vec_id"], Ragged.of_lists(block["neighbours"]).values)

    def extract_edges(table: pa.Table) -> np.ndarray:
        neighbours = Ragged.of_lists(table["neighbours"])
        src = ids.searchsorted(table["vec_id"])[neighbours.owners]
        scores = Ragged.of_lists(table["scores"]).values
        return _pack_edges(src, ids.searchsorted(neighbours.values), scores)

    top_edges = _top_k_edges(extract_edges(block), degree)
    node_indices = ids.searchsorted(nodes["vec_id"])
    is_new = ~np.isin(
        top_edges >> SCORE_BITS, extract_edges(nodes) >> SCORE_BITS, assume_unique=True
    )
    new_counts = np.bincount(
        (top_edges[is_new] >> 64 - INDEX_BITS).astype(int), minlength=len(ids)
    )[node_indices]
    adjacency = _build_adjacency_lists(top_edges, ids, node_indices)
    return adjacency.append_column("vector", nodes["vector"]).append_column(
        "new", pa.array(new_counts)
    )


def _pack_edges(src: np.ndarray, dst: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pack edges into uint64 values that sort by source, destination and descending score."""
    endpoints = (src << INDEX_BITS | dst).astype(np.uint64)
    return (
        endpoints << SCORE_BITS
        | _flip_float_order(scores.view(np.uint64)) >> 64 - SCORE_BITS
    )


def _flip_float_order(bits: np.ndarray) -> np.ndarray:
    """Convert float64 bit patterns to integer keys that sort in reverse order, or back again."""
    return np.where(bits >> 63, bits, bits ^ np.uint64(2**63 - 1))


def _top_k_edges(edges: np.ndarray, degree: int) -> np.ndarray:
    """Deduplicate edges and keep the top ``degree`` per source, by descending score."""
    edges = np.sort(edges)
    edges = edges[run_start_mask(edges >> SCORE_BITS)]
    ranked = np.sort(_swap_low_fields(edges, INDEX_BITS, SCORE_BITS))
    ranked = ranked[concat_ranges(0, find_runs(ranked >> 64 - INDEX_BITS)[1]) < degree]
    return _swap_low_fields(ranked, SCORE_BITS, INDEX_BITS)


def _swap_low_fields(packed: np.ndarray, middle_bits: int, low_bits: int) -> np.ndarray:
    middle = packed >> low_bits & 2**middle_bits - 1
    low = packed & 2**low_bits - 1
    return (packed >> middle_bits + low_bits << low_bits | low) << middle_bits | middle


def _build_adjacency_lists(
    edges: np.ndarray, ids: np.ndarray, node_indices: np.ndarray
) -> pa.Table:
    """Unpack edges into one row per node. ``node_indices`` must include every edge's source."""
    offsets = np.append(
        (edges >> 64 - INDEX_BITS).searchsorted(node_indices), len(edges)
    )
    neighbours = ids[edges >> SCORE_BITS & 2**INDEX_BITS - 1]
    scores = _flip_float_order(edges << 64 - SCORE_BITS).view(np.float64)
    columns = {
        "neighbours": Ragged(neighbours, offsets),
        "scores": Ragged(scores, offsets),
    }
    return pa.table(
        {
            "vec_id": ids[node_indices],
            **{name: col.to_lists() for name, col in columns.items()},
        }
    )


def _search_segment(
    nodes: pa.Table, queries: pa.Table, dimensions: int, limit: int, beam: int
) -> pa.Table:
    nodes = nodes.sort_by("vec_id")
    ids = nodes["vec_id"].to_numpy()
    vectors = to_matrix(nodes["vector"], dimensions)
    linked = Ragged.of_lists(nodes["linked"])
    adjacency = np.repeat(
        np.arange(len(ids))[:, None], linked.lengths.max(initial=0), axis=1
    )
    adjacency[linked.owners, concat_ranges(0, linked.lengths)] = ids.searchsorted(
        linked.values
    )
    entry_points = np.argsort(splitmix64(ids))[:beam]

    indices = np.empty((len(queries), min(limit, len(ids))), int)
    scores = np.empty(indices.shape)
    for start in range(0, len(queries), 256):
        batch = slice(start, start + 256)
        query_vectors = to_matrix(queries["vector"][batch], dimensions)
        beams, beam_scores = _walk(vectors, adjacency, entry_points, query_vectors)
        top_k = np.lexsort([beams, -beam_scores])[:, :limit]
        indices[batch], scores[batch] = (
            np.take_along_axis(x, top_k, 1) for x in (beams, beam_scores)
        )
    query_ids = np.repeat(queries["vec_id"].to_numpy(), indices.shape[1])
    return pa.table(
        {
            "query_id": query_ids,
            "original": ids[indices.ravel()],
            "score": scores.ravel(),
        }
    )


def _walk(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
):
    """Run a batched greedy beam search and return each query's final beam and its scores.

    Each step scores the neighbours of the best unexpanded node. A query finishes once every node
    in its beam has been expanded.
    """
    beams = np.tile(entry_points, (len(queries), 1))
    query_indices = np.arange(len(queries)).repeat(len(entry_points))
    scores = paired_products(queries, query_indices, vectors, beams.ravel()).reshape(
        beams.shape
    )
    is_unexpanded = np.ones(beams.shape, bool)
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[:, entry_points] = True
    while len(active := np.flatnonzero(is_unexpanded.any(axis=1))):
        priorities = np.where(
            is_unexpanded[active], np.nan_to_num(scores[active]), -np.inf
        )
        best_slots = priorities.argmax(axis=1)
        is_unexpanded[active, best_slots] = False
        neighbours = adjacency[beams[active, best_slots]]
        is_new = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        neighbour_scores = np.full(neighbours.shape, -np.inf)
        query_indices = active.repeat(is_new.sum(axis=1))
        neighbour_scores[is_new] = paired_products(
            queries, query_indices, vectors, neighbours[is_new]
        )

        top_k = np.argsort(
            -np.hstack([scores[active], neighbour_scores]), kind="stable"
        )[:, : len(entry_points)]
        for state, updates in (
            (beams, neighbours),
            (scores, neighbour_scores),
            (is_unexpanded, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], updates]), top_k, axis=1
            )
    return beams, scores
