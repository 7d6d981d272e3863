"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Shingles are ordered by document frequency. A document with too many shingles that occur nowhere
   else cannot match anything and is pruned.
2. Prefix filtering: two similar sets must share a shingle in their prefixes of rarest shingles.
   For the smaller set, it must be in the even shorter index prefix (Xiao et al., "Efficient
   similarity joins for near duplicate detection"). Each indexed shingle has an anchor, the lowest
   document id indexed under it, and documents that share an anchor form a candidate group.
3. Within a group, the indexed sets are stored in a `PrefixTree`, and all sets probe it. Large
   groups are split into blocks, and a task processes one tile (a stored block and a probe block)
   at a time.

A document's set consists of its distinct shingles of ``width`` words, with ASCII letters
lowercased. A shorter document is a single shingle; a text that is null or has no words has an empty
set and matches nothing. Two documents match if their intersection is at least ``percent`` percent
of their union. Shingles are compared by 57-bit fingerprints. `Corpus` defines which rows count as
documents. Other columns are ignored, and empty input produces an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from cablake.llm.arrays import Ragged, label_components
from cablake.llm.bundles import KeySpace
from cablake.llm.columns import hash_bucket, unwrap_rows, wrap_rows
from cablake.llm.copies import Corpus, distinct_texts, document_key
from cablake.llm.prefix_tree import PrefixTree
from cablake.llm.words import BYTES_PER_WORD, shingle_sets
from cablake.operators.graphs import connected_components
from cablake.operators.joins import Lookup, salted_join
from cablake.sources.scratch import materialize

# Target sets per block. Blocks hold fewer if sets average more than SHINGLES_PER_SET shingles.
BLOCK_SETS = 256
SHINGLES_PER_SET = 1024
# Fractions of a block sampled for a group's hub, from all members and from the most central ones.
HUB_RANDOM, HUB_CENTRAL = 0.5, 0.125


class JaccardJoin:
    """Find near-duplicate documents in a DataFrame with ``doc_id`` and ``text`` columns."""

    def __init__(
        self,
        docs: DataFrame,
        percent: int = 80,
        width: int = 5,
        block_sets: int = BLOCK_SETS,
    ):
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and width be at least 1"
            )
        self._docs = docs
        self._percent = percent
        self._block_sets = block_sets
        self._corpus = Corpus(docs)
        self._sets = materialize(_build_ordered_sets(self._corpus, percent, width))
        self._members = materialize(self._group_members())

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` for each document.

        The representative is the document's first exact duplicate, or the document itself.
        """
        sizes = self._sets.selectExpr("doc_id AS original", "size")
        return salted_join(self._corpus.listing, sizes, ["original"]).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "IF(size > 0, original, doc_id) AS representative",
        )

    def pairs(self) -> DataFrame:
        """Return all matching representatives (``doc_id`` < ``other_id``) with their ``jaccard``.

        A group of n near duplicates yields O(n^2) pairs; `components` avoids materializing them.
        """
        percent = self._percent

        def find_pairs(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            sizes = tile["size"].to_numpy()
            stored_idx, probe_idx, overlap = _join_tile(tile, percent)
            min_ids, max_ids = np.sort([ids[stored_idx], ids[probe_idx]], axis=0)
            jaccard = overlap / (sizes[stored_idx] + sizes[probe_idx] - overlap)
            matches = pa.table(
                {"doc_id": min_ids, "other_id": max_ids, "jaccard": jaccard}
            )
            return matches.filter(min_ids < max_ids)

        tiles = self._tiles(
            _assign_join_roles(self._members, 0, stored="is_indexed", probing="true")
        )
        schema = "doc_id long, other_id long, jaccard double"
        return tiles.applyInArrow(find_pairs, schema).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's lowest id.

        All members of a group are first compared with its hub: a one-block sample that includes
        some members with the fewest unshared shingles. This fully resolves a small group and
        connects most of a large one in linear time. Only members outside the group's largest
        connected component are then compared with the remaining blocks. No pair that could merge
        two components is skipped.
        """
        hub_roles = _assign_join_roles(
            self._members, 0, stored="is_indexed AND is_hub", probing="true"
        )
        labels = materialize(connected_components(self._spanning_links(hub_roles)))
        remaining_roles = materialize(self._meetings_of_strays(labels))
        if not remaining_roles.isEmpty():
            labels = connected_components(
                self._spanning_links(remaining_roles).union(labels)
            )
        component_lookup = Lookup(labels.toDF("representative", "component"))
        return component_lookup.join_to(
            self.membership(), ["representative"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative) AS component_id",
        )

    def deduplicated(self) -> DataFrame:
        """Return one unchanged row for each component's lowest id, plus all rows with a null id."""
        dropped_ids = (
            self.components().filter("doc_id != component_id").select("doc_id")
        )
        repeated_keys = self._corpus.listing.filter("n_rows > 1").select(
            "doc_id", "digest"
        )
        rows = wrap_rows(self._docs, **document_key())
        result = Lookup(dropped_ids.union(repeated_keys.select("doc_id"))).join_to(
            rows, ["doc_id"], "anti"
        )
        if not repeated_keys.isEmpty():
            retained_keys = Lookup(repeated_keys.join(dropped_ids, "doc_id", "anti"))
            deduped = retained_keys.join_to(
                rows, repeated_keys.columns, "semi"
            ).dropDuplicates(["doc_id"])
            result = result.unionByName(deduped)
        return unwrap_rows(result)

    def _group_members(self) -> DataFrame:
        """Build candidate groups: ``anchor``, ``doc_id``, ``size``, ``is_indexed``, ``is_hub``."""
        prefix_tokens = self._sets.selectExpr(
            "*", "posexplode(slice(tokens, 1, prefix)) AS (place, token)"
        ).selectExpr(
            "doc_id", "size", "own", "token", "place < index_prefix AS is_indexed"
        )
        anchor = F.min(when(col("is_indexed"), col("doc_id")))
        anchors = materialize(
            prefix_tokens.groupBy("token")
            .agg(anchor.alias("anchor"), count("*").alias("holders"))
            .filter("holders > 1 AND anchor IS NOT NULL")
            .drop("holders")
        )
        members = materialize(
            salted_join(prefix_tokens, anchors, ["token"])
            .groupBy("anchor", "doc_id", "size", "own")
            .agg(F.max("is_indexed").alias("is_indexed"))
        )
        loads = members.groupBy("anchor", "own").agg(
            self._load(lit(True)).alias("load")
        )
        group_stats = Lookup(
            loads.groupBy("anchor").agg(
                F.min("own").alias("fewest_own"),
                ceil(min_by("load", "own") / HUB_CENTRAL).alias("central_lots"),
                ceil(F.sum("load") / HUB_RANDOM).alias("lots"),
            )
        )
        in_random_sample, in_central_sample = (
            hash_bucket(col(buckets_col), "doc_id", lit(buckets_col)) == 0
            for buckets_col in ("lots", "central_lots")
        )
        is_hub = in_random_sample | in_central_sample & (
            col("own") == col("fewest_own")
        )
        # Any match adds at least the group's minimum number of unshared shingles to the union.
        can_match = f"100 * (size - own) >= {self._percent} * (size + fewest_own)"
        candidates = group_stats.join_to(members, ["anchor"]).filter(can_match)
        return candidates.select(
            "anchor", "doc_id", "size", "is_indexed", is_hub.alias("is_hub")
        )

    def _load(self, condition: Column) -> Column:
        """Estimate the blocks needed for members matching ``condition``, at most one per member."""
        n_sets = count_if(condition)
        n_shingles = F.sum(when(condition, col("size")))
        return least(
            greatest(n_sets, n_shingles / SHINGLES_PER_SET) / self._block_sets, n_sets
        )

    def _meetings_of_strays(self, labels: DataFrame) -> DataFrame:
        """Assign join roles for the comparisons that remain after the hub pass.

        Pairs within a group's largest component are skipped.
        """
        is_pending = expr("is_indexed AND NOT is_hub")
        labelled = materialize(
            self._members.join(
                labels.toDF("doc_id", "component"), "doc_id", "left"
            ).withColumns(
                {"component": coalesce("component", "doc_id"), "is_left": is_pending}
            )
        )
        largest = F.max(struct("members", "component"))["component"]
        groups = (
            labelled.groupBy("anchor", "component")
            .agg(count("*").alias("members"), F.max("is_left").alias("has_left"))
            .groupBy("anchor")
            .agg(
                largest.alias("largest"),
                expr("max(has_left) AND count(*) > 1 AS is_open"),
            )
        )
        members = Lookup(groups.filter("is_open")).join_to(labelled, ["anchor"])
        outside_largest = "component != largest"
        return _assign_join_roles(
            members, 0, stored=f"is_left AND {outside_largest}", probing="true"
        ).union(
            _assign_join_roles(
                members,
                1,
                stored=f"is_left AND NOT {outside_largest}",
                probing=outside_largest,
            )
        )

    def _tiles(self, roles: DataFrame) -> GroupedData:
        """Group each join pass into tiles by stored block (``shelf``) and probe ``block``."""
        pass_keys = ["anchor", "meeting"]
        block_counts = (
            ceil(self._load(col(role))).cast("int").alias(name)
            for role, name in (("is_stored", "shelves"), ("is_probe", "blocks"))
        )
        grids = Lookup(
            roles.groupBy(pass_keys)
            .agg(*block_counts)
            .filter("shelves > 0 AND blocks > 0")
        )
        sets = self._sets.filter("prefix > 0").select("doc_id", "tokens")
        # Replicate each stored set across its grid row and each probe set down its grid column.
        # A set with both roles is sent only once to the tile where the two intersect.
        row_tiles = "IF(is_stored, transform(sequence(0, blocks - 1), b -> array(shelf, b)), array())"
        other_rows = "array_remove(sequence(0, shelves - 1), IF(is_stored, shelf, -1))"
        column_tiles = (
            f"IF(is_probe, transform({other_rows}, s -> array(s, block)), array())"
        )
        return (
            grids.join_to(roles, pass_keys)
            .withColumn("shelf", hash_bucket(col("shelves"), "doc_id"))
            .withColumn("block", hash_bucket(col("blocks"), "doc_id"))
            .join(sets.hint("merge"), "doc_id")
            .selectExpr("*", f"explode(concat({row_tiles}, {column_tiles})) AS tile")
            .selectExpr(
                *pass_keys,
                "tile",
                "doc_id",
                "size",
                "tokens",
                "is_stored AND tile[0] = shelf AS is_stored",
                "is_probe AND tile[1] = block AS is_probe",
            )
            .groupBy(*pass_keys, "tile")
        )

    def _spanning_links(self, roles: DataFrame) -> DataFrame:
        percent = self._percent

        def build_spanning_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            stored_idx, probe_idx, _ = _join_tile(tile, percent)
            roots = ids[label_components(len(ids), stored_idx, probe_idx)]
            return pa.table({"source": ids, "target": roots}).filter(ids != roots)

        return self._tiles(roles).applyInArrow(
            build_spanning_edges, "source long, target long"
        )


def _assign_join_roles(
    members: DataFrame, pass_id: int, stored: str, probing: str
) -> DataFrame:
    """Assign group members to the stored and probe sides of a join pass using SQL predicates."""
    exprs = f"{pass_id} AS meeting", f"{stored} AS is_stored", f"{probing} AS is_probe"
    return members.selectExpr("anchor", "doc_id", "size", *exprs).filter(
        "is_stored OR is_probe"
    )


def _join_tile(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of matching stored and probe sets, and their intersection sizes."""
    stored_rows, probe_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_stored", "is_probe")
    )
    sizes = tile["size"].to_numpy()
    tokens = Ragged.of_lists(tile["tokens"])
    # Put frequent shingles first so that near duplicates share long paths in the trie.
    sets = Ragged(-np.concatenate([row[::-1] for row in tokens]), tokens.offsets)
    tree = PrefixTree(sets.take(stored_rows), sizes[stored_rows])
    stored_idx, probe_idx, overlap = tree.similar(
        sets.take(probe_rows), sizes[probe_rows], percent
    )
    return stored_rows[stored_idx], probe_rows[probe_idx], overlap


def _build_ordered_sets(corpus: Corpus, percent: int, width: int) -> DataFrame:
    """Build the frequency-ordered shingle set of each distinct text.

    ``size`` counts its shingles, ``own`` counts the unshared ones, and ``tokens`` lists the rest,
    rarest first. Any matching set contains one of the first ``prefix`` tokens, and any matching set
    of equal or greater size contains one of the first ``index_prefix``. ``tokens`` is empty when
    ``prefix`` is 0.
    """

    def extract_shingles(bundle: pa.Table):
        return shingle_sets(distinct_texts(bundle)[1], width).values, None

    def sort_by_frequency(bundle: pa.Table, get_counts) -> pa.Table:
        ids, texts = distinct_texts(bundle)
        shingles = shingle_sets(texts, width)
        doc_freqs = get_counts(shingles.values)
        # Store the log frequency in the high bits so that a numeric sort puts rare tokens first.
        log_freqs = np.minimum(2 * np.log2(doc_freqs), 63).astype(np.uint64)
        tokens = (log_freqs << 57 | shingles.values >> 7).view(np.int64)
        shared = Ragged(tokens, shingles.offsets).keep(doc_freqs > 1)
        sizes = shingles.lengths
        n_unshared = shingles.lengths - shared.lengths
        min_overlaps = -(-sizes * percent // 100), -(
            -sizes * 2 * percent // (100 + percent)
        )
        prefix, index_prefix = np.int32(
            shared.lengths + 1 - np.maximum(min_overlaps, 1)
        ).clip(0)
        shared = shared.keep(np.repeat(prefix > 0, shared.lengths))
        for row in shared:
            row.sort()
        columns = {
            "size": sizes,
            "own": n_unshared,
            "prefix": prefix,
            "index_prefix": index_prefix,
        }
        return pa.table({"doc_id": ids, **columns, "tokens": shared.to_lists()})

    bundles = corpus.bundles()
    key_space = KeySpace.holding(corpus.size // BYTES_PER_WORD, bundles.width)
    schema = "doc_id long, size long, own long, prefix int, index_prefix int, tokens array<long>"
    return bundles.with_corpus_counts(
        extract_shingles, key_space, sort_by_frequency, schema
    )
