"""Exact deduplication, so that each distinct text is searched only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from cablake.llm.arrays import Ragged, run_start_mask
from cablake.llm.bundles import Bundles
from cablake.llm.columns import text_bytes
from cablake.operators.joins import Lookup
from cablake.sources.scratch import materialize


def document_key() -> dict[str, Column]:
    """Return the document key columns: ``doc_id`` and the first 128 bits of the text's SHA-256."""
    digest = unhex(substring(sha2(text_bytes(), 256), 1, 32))
    return {"doc_id": col("doc_id").cast("long"), "digest": digest}


class Corpus:
    """A document corpus built from a DataFrame with ``doc_id`` and ``text`` columns.

    Rows with a null id are dropped. When rows share an id, the text with the lowest digest is
    kept. ``listing`` has one row per document: ``doc_id``, ``digest``, ``n_bytes``, ``n_rows``
    and ``original``, the smallest id with the same text.
    """

    def __init__(self, docs_df: DataFrame):
        key_cols = [column.alias(name) for name, column in document_key().items()]
        self._rows = docs_df.select(*key_cols, text_bytes().alias("text")).filter(
            "doc_id IS NOT NULL"
        )
        content = struct("digest", octet_length("text").cast("long").alias("n_bytes"))
        metadata_df = materialize(
            self._rows.select("doc_id", content.alias("content"))
            .groupBy("doc_id")
            .agg(F.min("content").alias("content"), count("*").alias("n_rows"))
            .select("doc_id", "content.*", "n_rows")
        )
        canonical_lookup = Lookup(
            metadata_df.groupBy("digest")
            .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
            .filter("copies > 1")
            .drop("copies")
        )
        self.size = metadata_df.agg(F.sum("n_bytes")).first()[0] or 0
        self.listing = canonical_lookup.join_to(
            metadata_df, ["digest"], "left"
        ).withColumn("original", coalesce("original", "doc_id"))

    def bundles(self) -> Bundles:
        """Partition the corpus into bundles, to be read with `distinct_texts`.

        Each duplicate gets a tombstone row in its bundle, which avoids a join with the texts.
        """
        tombstones_df = self.listing.filter("doc_id != original").selectExpr(
            "doc_id", "X'' AS digest"
        )
        return Bundles(
            self._rows.unionByName(tombstones_df, allowMissingColumns=True), self.size
        )


def distinct_texts(bundle: pa.Table) -> tuple[np.ndarray, Ragged]:
    """Return the ids and texts of a bundle's documents, sorted by id and excluding duplicates."""
    order = pc.sort_indices(
        bundle, [("doc_id", "ascending"), ("digest", "ascending")]
    ).to_numpy()
    doc_ids = bundle["doc_id"].to_numpy()
    first_indices = order[run_start_mask(doc_ids[order])]
    canonical_indices = first_indices[
        bundle["text"].is_valid().to_numpy()[first_indices]
    ]
    return doc_ids[canonical_indices], Ragged.of_bytes(
        bundle["text"].take(canonical_indices)
    )
