"""Exact substring deduplication using a suffix array built in independent partitions.

A byte is removed if it is covered by a ``length``-byte substring that also starts earlier: in a
document with a smaller id, or at a lower offset in the same one. Substrings never cross documents,
may overlap, and are matched against the original input (following Lee et al., "Deduplicating
training data makes language models better").

Suffixes are partitioned by the minimizer of their first ``length`` bytes, so those that share that
prefix land in the same partition. A minimizer that occurs once in the corpus cannot have a match,
so its text is not shuffled. Each partition is sorted by `sort_suffixes`, after which a repeat is a
suffix that equals its predecessor. The result is exact.

Texts are treated as UTF-8 bytes, and null as empty. `Corpus` determines which rows are documents:
a duplicate row gets its document's result, and any other row passes through unchanged. Empty input
produces empty output, and new columns overwrite existing columns of the same name.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    size,
    sort_array,
    struct,
    when,
)

from cablake.llm.arrays import (
    Ragged,
    sliding_uint64,
    chunk_slices,
    concat_ranges,
    find_runs,
    splitmix64,
)
from cablake.llm.bundles import KeySpace, get_num_tasks
from cablake.llm.columns import (
    PIECE_BYTES,
    text_bytes,
    unwrap_rows,
    with_arrow_columns,
    wrap_rows,
)
from cablake.llm.copies import Corpus, distinct_texts, document_key
from cablake.llm.minimizers import MAX_LENGTH, find_minimizer_spans
from cablake.llm.suffix_sort import sort_suffixes
from cablake.operators.joins import Lookup

# Minimizer counts above which windows are rekeyed to reduce skew: on most of their bytes above the
# first threshold, and on all above the second. This distributes a common line by its context.
SKEW_THRESHOLDS = (2**11, 2**19)


def find_repeated_spans(
    docs: DataFrame,
    length: int = 100,
    skew_thresholds: tuple[int, int] = SKEW_THRESHOLDS,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and exclusive ``end`` for each maximal byte span to remove."""
    return _find_maximal_spans(Corpus(docs), length, skew_thresholds)


def annotate_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add ``spans`` (the removed ranges) and ``kept`` (the exact remaining bytes) to each row."""
    return unwrap_rows(
        _remove_repeated_spans(docs, length, whole_characters=False), "spans", "kept"
    )


def deduplicate_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated substrings from ``text``, dropping rows that the removal leaves blank.

    Partially covered characters are kept, so the texts remain valid UTF-8.
    """
    deduplicated = _remove_repeated_spans(
        docs, length, whole_characters=True
    ).withColumn("text", expr("IF(size(spans) > 0, string(kept), string(row.text))"))
    remaining = deduplicated.filter((size("spans") == 0) | col("text").rlike(r"\S"))
    return unwrap_rows(
        remaining.withColumn("row", col("row").withField("text", col("text")))
    )


def _remove_repeated_spans(
    docs: DataFrame, length: int, whole_characters: bool
) -> DataFrame:
    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> dict:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return {
            "rest": [
                text and _remove_spans(text, doc_spans, whole_characters)
                for text, doc_spans in pairs
            ]
        }

    corpus = Corpus(docs)
    span_lookup = Lookup(
        _find_maximal_spans(corpus, length, SKEW_THRESHOLDS)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
        .join(corpus.listing.select("doc_id", "digest"), "doc_id")
    )
    df = wrap_rows(docs, **document_key(), whole=text_bytes())
    df = span_lookup.join_to(df, ["doc_id", "digest"], "left")
    affected_text = when(col("spans").isNotNull(), col("whole"))
    return with_arrow_columns(
        df, [affected_text, col("spans")], remove_batch_spans, "rest binary"
    ).withColumns(
        {"spans": coalesce("spans", array()), "kept": coalesce("rest", "whole")}
    )


def _remove_spans(text: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    def splits_character(offset: int) -> bool:
        return whole_characters and offset < len(text) and text[offset] & 0xC0 == 0x80

    parts, prev_end = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        while start < end and splits_character(start):
            start += 1
        while start < end and splits_character(end):
            end -= 1
        parts.append(text[prev_end:start])
        prev_end = end
    return b"".join([*parts, text[prev_end:]])


def _find_maximal_spans(
    corpus: Corpus, length: int, skew_thresholds: tuple[int, int]
) -> DataFrame:
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must lie between 1 and {MAX_LENGTH}")
    duplicates = corpus.listing.filter(f"doc_id != original AND n_bytes >= {length}")
    spans = _find_unmerged_spans(corpus, length, skew_thresholds).union(
        duplicates.selectExpr("doc_id", "0L", "n_bytes")
    )
    # A document's spans represent distinct windows, so ordering by start also orders them by end.
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    return (
        spans.withColumn("is_apart", col("start") > lag("end").over(doc_window))
        .withColumn("run", count_if("is_apart").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_unmerged_spans(
    corpus: Corpus, length: int, skew_thresholds: tuple[int, int]
) -> DataFrame:
    """Return possibly overlapping spans that cover the repeats among the distinct texts."""
    bundles = corpus.bundles()
    gram_size = (length + 2) // 3

    def extract_key_weights(bundle: pa.Table):
        spans = find_minimizer_spans(distinct_texts(bundle)[1], length, gram_size)
        return spans["key"], spans["weight"]

    def emit_candidates(bundle: pa.Table, get_counts) -> pa.Table:
        ids, texts = distinct_texts(bundle)
        spans = find_minimizer_spans(texts, length, gram_size)
        skew_levels = np.searchsorted([1, *skew_thresholds], get_counts(spans["key"]))
        spans, skew_levels = spans[skew_levels > 0], skew_levels[skew_levels > 0]
        # Shuffle identical span content once per bundle. Later occurrences are known repeats.
        is_first = _first_occurrence_mask(_extract_span_bytes(texts, spans, length))
        skewed, highly_skewed = (
            spans[is_first & (skew_levels == level)] for level in (2, 3)
        )
        to_sort = np.concatenate(
            [
                spans[is_first & (skew_levels == 1)],
                _subdivide_spans(texts, skewed, length, length - length // 10),
                _subdivide_spans(texts, highly_skewed, length, length),
            ]
        )
        candidates = np.concatenate([to_sort, spans[~is_first]])
        contents = [
            _extract_span_bytes(texts, to_sort, length),
            pa.nulls((~is_first).sum(), pa.binary()),
        ]
        columns = {
            "key": candidates["key"].view(np.int64),
            "doc_id": ids[candidates["text"]],
            "start": candidates["start"],
            "windows": candidates["windows"],
            "content": pa.concat_arrays(contents),
        }
        return pa.table(columns)

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in _find_repeats_in_chunks(batches, length):
            yield from spans.to_batches()

    key_space = KeySpace.holding(
        2 * corpus.size // (length - gram_size + 2), bundles.width
    )
    schema = "key long, doc_id long, start int, windows int, content binary"
    candidates = bundles.with_corpus_counts(
        extract_key_weights, key_space, emit_candidates, schema
    )
    return (
        candidates.repartition(get_num_tasks(candidates, bundles.count), "key")
        .sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(find_partition_repeats, "doc_id long, start long, end long")
    )


def _extract_span_bytes(texts: Ragged, spans: np.ndarray, length: int) -> pa.Array:
    data = texts.values.tobytes()
    starts = texts.offsets[spans["text"]] + spans["start"]
    bounds = zip(starts.tolist(), (starts + spans["windows"] + length - 1).tolist())
    return pa.array([data[start:end] for start, end in bounds], pa.binary())


def _first_occurrence_mask(contents: pa.Array) -> np.ndarray:
    # Dictionary encoding assigns codes in order of first appearance.
    codes = contents.dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _subdivide_spans(
    texts: Ragged, spans: np.ndarray, length: int, gram_size: int
) -> np.ndarray:
    subspans = find_minimizer_spans(
        Ragged.of_bytes(_extract_span_bytes(texts, spans, length)), length, gram_size
    )
    subspans["start"] += spans["start"][subspans["text"]]
    subspans["text"] = spans["text"][subspans["text"]]
    return subspans


def _find_repeats_in_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.Table]:
    """Find repeats in a key-sorted stream of spans, using bounded chunks that never split a key.

    Spans with null content are known repeats. When a key exceeds the chunk size, its buffered spans
    are deduplicated, so a passage that occurs in every document uses no more memory than any other.
    """

    def to_full_spans(spans: pa.Table) -> pa.Table:
        return _spans(spans, 0, spans["windows"].to_numpy(), length)

    carryover: list[pa.Table] = []
    for batch in map(pa.table, batches):
        yield to_full_spans(batch.filter(batch["content"].is_null()))
        buffered = pa.concat_tables([*carryover, batch.drop_null()])
        if not len(key_starts := find_runs(buffered["key"].to_numpy())[0]):
            continue
        for chunk in chunk_slices(
            Ragged.of_bytes(buffered["content"]).offsets[key_starts], PIECE_BYTES
        ):
            yield _find_repeats_by_sorting(
                buffered[key_starts[chunk.start] : key_starts[chunk.stop]], length
            )
        last_group = buffered[key_starts[-1] :]
        if last_group["content"].nbytes > PIECE_BYTES:
            is_first = _first_occurrence_mask(last_group["content"].combine_chunks())
            yield to_full_spans(last_group.filter(~is_first))
            last_group = last_group.filter(is_first)
        carryover = [last_group]
    for last_group in carryover:
        yield _find_repeats_by_sorting(last_group, length)


def _find_repeats_by_sorting(spans: pa.Table, length: int) -> pa.Table:
    """Find repeats by suffix sorting. ``spans`` must be ordered by key, then earliest first."""
    texts = Ragged.of_bytes(spans["content"])
    window_counts = spans["windows"].to_numpy()
    suffixes = concat_ranges(texts.offsets[:-1], window_counts)

    # As in standard suffix sorting, bucket by prefix first. Singleton buckets need no sorting.
    prefixes = sliding_uint64(texts.values.tobytes())[suffixes] << 8 * max(
        8 - length, 0
    )
    buckets = splitmix64(
        prefixes + np.repeat(splitmix64(spans["key"].to_numpy()), window_counts)
    )
    bucketed = np.sort(buckets >> 32 << 32 | suffixes.astype(np.uint64))
    _, sizes = find_runs(bucketed >> 32)
    suffixes = bucketed[np.repeat(sizes > 1, sizes)].astype(np.uint32).astype(np.int64)

    order, is_repeat = sort_suffixes(texts.values, suffixes, sizes[sizes > 1], length)
    repeats = np.sort(order[is_repeat])
    span_indices = texts.offsets.searchsorted(repeats, "right") - 1
    run_starts, run_lengths = find_runs(repeats - np.arange(len(repeats)), span_indices)
    span_indices = span_indices[run_starts]
    return _spans(
        spans.take(span_indices),
        repeats[run_starts] - texts.offsets[span_indices],
        run_lengths,
        length,
    )


def _spans(
    spans: pa.Table, offsets: np.ndarray | int, window_counts: np.ndarray, length: int
):
    starts = spans["start"].to_numpy().astype(np.int64) + offsets
    ends = starts + window_counts + length - 1
    return pa.table({"doc_id": spans["doc_id"], "start": starts, "end": ends})
