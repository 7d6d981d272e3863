"""Validation and exact deduplication of embedding tables."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from cablake.llm.arrays import ArrowColumn, Ragged, concat_ranges
from cablake.operators.joins import Lookup
from cablake.sources.scratch import materialize


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero, and has no null, NaN or infinite component."""
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return (is_finite & exists(vector_col, lambda x: x != 0)).eqNullSafe(True)


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Return one row per ``vec_id`` with its ``vector``, which is null if none is valid.

    Rows with a null id are dropped. For duplicate ids, the valid vector that sorts first is
    kept.
    """
    return (
        rows.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(when(is_valid_vector("embedding"), col("embedding"))).alias("vector")
        )
    )


class Embeddings:
    """Vectors from a table with ``vec_id`` and ``embedding``, as selected by `deduplicate_by_id`.

    ``listing`` maps every ``vec_id`` to its ``original``, the smallest id with the same vector
    (null if invalid). ``distinct`` holds ``vec_id``, ``vector`` and ``copies`` for the ``count``
    distinct valid vectors. Vectors shorter than ``dimensions`` are treated as zero-padded.
    """

    def __init__(self, rows: DataFrame):
        digest = struct(*(xxhash64(lit(salt), "vector").alias(salt) for salt in "ab"))
        hashed = materialize(deduplicate_by_id(rows).withColumn("digest", digest))
        valid = hashed.filter("vector IS NOT NULL")
        duplicates = Lookup(
            valid.groupBy("digest")
            .agg(F.min("vec_id").alias("original"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        with_original_ids = duplicates.join_to(hashed, ["digest"], "left").selectExpr(
            "vec_id",
            "vector",
            "IF(vector IS NULL, NULL, coalesce(original, vec_id)) AS original",
            "coalesce(copies, 1) AS copies",
        )
        self.listing = with_original_ids.select("vec_id", "original", "copies")
        self.distinct = materialize(
            with_original_ids.filter("vec_id = original").drop("original")
        )
        stats = self.distinct.agg(count("*"), coalesce(F.max(size("vector")), lit(1)))
        self.count, self.dimensions = stats.first()


def to_matrix(vectors: ArrowColumn, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each to ``dimensions``."""
    rows = Ragged.of_lists(vectors)
    if (rows.lengths == dimensions).all():
        return rows.values.astype(np.float64).reshape(-1, dimensions)
    padded = np.zeros((len(rows), max(dimensions, rows.lengths.max())))
    padded[rows.owners, concat_ranges(0, rows.lengths)] = rows.values
    return padded[:, :dimensions]


def paired_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
):
    """Compute the dot product of each ``left[left_idx[i]]`` and ``right[right_idx[i]]`` in chunks."""
    products = np.empty(len(left_idx))
    chunk_size = 2**17 // left.shape[1] + 1
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]]
        )
    return products
