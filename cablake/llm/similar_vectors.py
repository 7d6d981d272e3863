"""Find near-duplicate embeddings by cosine similarity and group them into connected components.

1. Each vector gets a binary code and one random-hyperplane LSH key per band. Only vectors that
   share a key are compared. Key length grows with the table size, so buckets stay small.
2. Only the codes are shuffled to the buckets, where similarity estimates and their confidence
   bounds prune nearly all pairs, and therefore most vectors.
3. Full vectors are joined back for the remaining candidates, and only candidate pairs are verified,
   in double precision. A pair is counted in the first band in which it collides. Skewed buckets are
   split into blocks, and a task returns one row per vector, never one per pair.

A very large cluster of near duplicates would still take quadratic time. However, all vectors in a
ball of half the threshold angle around a centre are linked to each other. Balls are therefore
placed on the largest clusters, and pairs within the same ball are not verified.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cablake.llm.arrays import ArrowColumn, Ragged, label_components
from cablake.llm.binary_codes import CODE_COLUMNS, Quantiser, normalize_rows
from cablake.llm.columns import hash_bucket, with_arrow_columns
from cablake.llm.vectors import Embeddings, to_matrix, paired_products
from cablake.operators.graphs import connected_components
from cablake.operators.joins import Lookup
from cablake.sources.scratch import materialize

BUCKET_VECTORS = 256
BLOCK_VECTORS = 512
BUCKET_KEYS = ["band", "key"]
# Each skewed bucket in the first few bands is sampled for a candidate centre, and the centres whose
# balls hold the most vectors are used. These settings only affect performance.
CENTRE_BANDS = 3
CENTRE_SAMPLE = 64
MAX_BALLS = 1024
NO_BALL = -1
# The estimate for a true link falls this many standard deviations below its mean once in 3 million.
CONFIDENCE_SIGMAS = 5.0


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near duplicates in a DataFrame with ``vec_id`` and ``embedding``.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``n_links`` counts the other
    vectors with cosine similarity of at least ``threshold``. ``component_id`` is the smallest id in
    the connected component, and ``kept`` is true for that vector. Pairs below the threshold are
    never linked. A pair exactly at it is missed with probability ``miss_rate``, and more similar
    pairs less often. Invalid vectors have no links; see `deduplicate_by_id` for the handling of
    null and duplicate ids. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    embeddings = Embeddings(df)
    linker = _Linker.sized_for(
        embeddings.count, embeddings.dimensions, threshold, miss_rate, seed
    )
    schema = f"{CODE_COLUMNS}, keys array<long>"
    encoded = materialize(
        with_arrow_columns(embeddings.distinct, [col("vector")], linker.code, schema)
    )
    encoded = _with_balls(encoded, linker, block_vectors)
    edges = materialize(
        _find_edges_by_tile(encoded, linker, block_vectors).union(
            _find_edges_in_balls(encoded)
        )
    )

    degrees = edges.groupBy("original").agg(F.sum("links").alias("links"))
    components = connected_components(
        edges.selectExpr("original AS source", "root AS target")
    )
    component_lookup = Lookup(
        degrees.join(components.toDF("original", "component"), "original")
    )
    return component_lookup.join_to(
        embeddings.listing, ["original"], "left"
    ).selectExpr(
        "vec_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, original, vec_id) AS component_id",
        "vec_id = component_id AS kept",
    )


def _with_balls(encoded: DataFrame, linker: "_Linker", block_vectors: int) -> DataFrame:
    """Add ``ball``, the index of the first centre within half the threshold angle, or `NO_BALL`."""
    keys = posexplode(F.slice("keys", 1, CENTRE_BANDS)).alias(*BUCKET_KEYS)
    members = encoded.select("vec_id", "vector", keys)
    skewed_buckets = Lookup(
        members.groupBy(BUCKET_KEYS).count().filter(col("count") > block_vectors)
    )
    top_centres = (
        skewed_buckets.join_to(members, BUCKET_KEYS)
        .filter(hash_bucket(ceil(col("count") / CENTRE_SAMPLE), "vec_id") == 0)
        .groupBy(BUCKET_KEYS)
        .applyInArrow(
            lambda sample: linker.centre(sample), "inside double, centre array<double>"
        )
        .filter(col("inside") > block_vectors / 2)
        .orderBy(desc("inside"), "centre")
        .limit(MAX_BALLS)
        .toArrow()
    )
    if not len(top_centres):
        return encoded.withColumn("ball", lit(NO_BALL).cast("long"))
    centres = linker.units(top_centres["centre"])
    # Deduplicate centres: two in one cluster would split it, forcing cross-ball pair verification.
    centres = centres[
        ~np.triu(centres @ centres.T >= linker.ball_cosine, 1).any(axis=0)
    ]

    def assign_balls(vectors: pa.Array) -> dict:
        in_ball = linker.units(vectors) @ centres.T >= linker.ball_cosine
        return {"ball": np.where(in_ball.any(axis=1), in_ball.argmax(axis=1), NO_BALL)}

    return materialize(
        with_arrow_columns(encoded, [col("vector")], assign_balls, "ball long", 2**16)
    )


def _find_edges_in_balls(encoded: DataFrame) -> DataFrame:
    members = encoded.filter(col("ball") != NO_BALL)
    balls = members.groupBy("ball").agg(
        F.sum("copies").alias("all"), F.min("vec_id").alias("root")
    )
    return members.join(broadcast(balls), "ball").selectExpr(
        "vec_id", "all - copies", "root"
    )


def _find_edges_by_tile(
    encoded: DataFrame, linker: "_Linker", block_vectors: int
) -> DataFrame:
    """Find links between vectors that do not share a ball.

    A tile is a pair of blocks. ``partners`` is the number of blocks a vector is compared against.
    """
    code_columns = ["code", "first_factor", "second_factor"]
    members = encoded.select(
        "vec_id", "ball", *code_columns, posexplode("keys").alias(*BUCKET_KEYS)
    )
    members = _find_skewed_buckets(members, block_vectors).join_to(
        members, BUCKET_KEYS, "left"
    )
    candidates = (
        members.filter("outer IS NULL")
        .groupBy(BUCKET_KEYS)
        .applyInArrow(
            lambda bucket: linker.suspects(bucket), "band int, key long, vec_id long"
        )
        .withColumns({"block": lit(0), "partners": lit(1)})
    )
    in_main_ball = col("ball") == col("main_ball")
    inner_blocks = col("inner")
    outer_blocks = col("outer")
    block = when(in_main_ball, outer_blocks + hash_bucket(inner_blocks, "vec_id"))
    skewed_members = members.filter(outer_blocks.isNotNull()).select(
        *BUCKET_KEYS,
        "vec_id",
        block.otherwise(hash_bucket(outer_blocks, "vec_id")),
        when(in_main_ball, outer_blocks).otherwise(outer_blocks + inner_blocks),
    )
    return (
        candidates.union(skewed_members)
        .filter("partners > 0")
        .join(encoded.hint("merge"), "vec_id")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy(*BUCKET_KEYS, "low", "high")
        .applyInArrow(
            lambda tile: linker.links(tile), "original long, links long, root long"
        )
    )


def _find_skewed_buckets(members: DataFrame, block_vectors: int) -> Lookup:
    """Find buckets with more than ``block_vectors`` members.

    ``main_ball`` is the bucket's largest ball. ``inner`` and ``outer`` are the numbers of blocks
    needed for the members inside and outside that ball.
    """
    main_ball = F.max(when(col("ball") != NO_BALL, struct("count", "ball")))
    inner_count = zeroifnull(main_ball["count"])
    total_count = F.sum("count")
    ball_counts = members.groupBy(*BUCKET_KEYS, "ball").count()
    buckets = ball_counts.groupBy(BUCKET_KEYS).agg(
        main_ball["ball"].alias("main_ball"),
        ceil(inner_count / block_vectors).cast("int").alias("inner"),
        ceil((total_count - inner_count) / block_vectors).cast("int").alias("outer"),
        (total_count > block_vectors).alias("is_crowded"),
    )
    return Lookup(buckets.filter("is_crowded").drop("is_crowded"))


@dataclass(frozen=True)
class _Linker:
    """Executor-side encoding and matching. ``planes`` has shape (dimensions, bands, bits)."""

    quantiser: Quantiser
    planes: np.ndarray
    threshold: float

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        dimensions: int,
        threshold: float,
        miss_rate: float,
        seed: int,
    ):
        bits = max(4, (n_vectors // BUCKET_VECTORS).bit_length())
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        rng = np.random.default_rng(seed)
        planes = rng.standard_normal((dimensions, bands, bits), np.float32)
        return cls(Quantiser.at_random(dimensions, rng), planes, threshold)

    @property
    def ball_cosine(self) -> float:
        """Minimum cosine similarity to a common centre that guarantees two vectors are linked."""
        return math.cos(math.acos(self.threshold) / 2) + 1e-9

    def units(self, vectors: ArrowColumn) -> np.ndarray:
        return normalize_rows(to_matrix(vectors, len(self.planes)))

    def code(self, vectors: pa.Array) -> dict:
        normalized, (_, bands, bits) = self.units(vectors), self.planes.shape
        keys = [
            (normalized @ self.planes[:, band] > 0) @ 2 ** np.arange(bits)
            for band in range(bands)
        ]
        keys_by_vector = Ragged.of_lengths(
            np.column_stack(keys).ravel(), np.full(len(normalized), bands)
        )
        return {**self.quantiser.encode(normalized), "keys": keys_by_vector.to_lists()}

    def centre(self, sample: pa.Table) -> pa.Table:
        """Return the centroid of a bucket's densest region and its ball's estimated member count."""
        normalized = self.units(sample.sort_by("vec_id")["vector"])
        adjacency = normalized @ normalized.T >= self.threshold
        np.fill_diagonal(adjacency, True)
        (centre,) = normalize_rows(
            normalized[adjacency[adjacency.sum(axis=1).argmax()]].sum(
                axis=0, keepdims=True
            )
        )
        estimated_count = (
            np.mean(normalized @ centre >= self.ball_cosine)
            * sample["count"][0].as_py()
        )
        return pa.table({"inside": [estimated_count], "centre": [centre]})

    def suspects(self, codes: pa.Table) -> pa.Table:
        """Return the bucket members that belong to at least one candidate pair."""
        codes = codes.sort_by("vec_id")
        candidate_mask = np.triu(self._open_pairs(codes, codes), 1)
        is_candidate = candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
        return codes.select(["band", "key", "vec_id"]).filter(is_candidate)

    def links(self, tile: pa.Table) -> pa.Table:
        """Return each linked vector's new link count and smallest connected id within a tile."""
        tile = tile.sort_by("vec_id")
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("vec_id", "copies", "block")
        )
        band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        candidate_mask = self._open_pairs(tile.take(left), tile.take(right))
        balls = tile["ball"].to_numpy()
        candidate_mask &= (balls[left, None] != balls[right]) | (
            balls[right] == NO_BALL
        )
        keys = Ragged.of_lists(tile["keys"]).values.reshape(len(ids), -1)
        for prior_band_keys in keys.T[:band]:
            candidate_mask &= prior_band_keys[left, None] != prior_band_keys[right]
        src, dst = np.nonzero(
            np.triu(candidate_mask, 1) if low == high else candidate_mask
        )
        src, dst = left[src], right[dst]

        normalized = self.units(tile["vector"])
        is_link = paired_products(normalized, src, normalized, dst) >= self.threshold
        src, dst = src[is_link], dst[is_link]
        degrees = np.bincount(
            np.append(src, dst), copies[np.append(dst, src)], len(ids)
        )
        roots = ids[label_components(len(ids), src, dst)]
        result = pa.table(
            {"original": ids, "links": degrees.astype(np.int64), "root": roots}
        )
        return result.filter(degrees > 0)

    def _open_pairs(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        return self.quantiser.may_reach(left, right, self.threshold, CONFIDENCE_SIGMAS)
