"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

Each text is tokenized into words, with ASCII letters lowercased, followed by one end token. A null
text is treated as empty and has only the end token. Every row is scored, and training rows are not
deduplicated. With no training text, every token has probability 1. Output columns replace existing
columns of the same name.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cablake.llm.arrays import Ragged, lengths_to_offsets, chunk_slices
from cablake.llm.bundles import (
    RESPONSE_SCHEMA,
    PACKET_SCHEMA,
    Bundles,
    KeySpace,
    PacketRouter,
    group_evenly,
)
from cablake.llm.columns import (
    LARGE_CHUNK_BYTES,
    text_bytes,
    unwrap_rows,
    use_small_batches,
    with_arrow_columns,
    wrap_rows,
)
from cablake.llm.count_filter import (
    build_segment,
    expected_counts,
    probe_levels,
    quantise,
)
from cablake.llm.words import BYTES_PER_WORD, extend_ngrams, pad_rows, word_fingerprints
from cablake.session import eager_shuffle_cleanup
from cablake.sources.scratch import materialize

# Filters up to this size are broadcast. For larger ones, lookup keys are shuffled to the segments.
BROADCAST_BYTES = 128 * 2**20
MIN_SEGMENTS = 16
PARTITION_KEYS = ("doc_id", "text")
# A history seen n times has interpolation weight HISTORY_WEIGHT * n / (n + HISTORY_PRIOR).
HISTORY_WEIGHT = 0.5
HISTORY_PRIOR = 200


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation of n-gram orders, starting from add-one smoothed unigrams."""

    order: int
    min_count: int
    texts: int
    tokens: int
    vocabulary: int

    def log10_probabilities(
        self, tokens: Ragged, lookup_levels: Callable[[int, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the total log10 probability of each text.

        ``lookup_levels(n, positions)`` probes the filter for the (n+1)-grams ending at ``positions``.
        """
        counts = expected_counts(lookup_levels(0, np.arange(len(tokens.values))), 1)
        probs = np.minimum(counts + 1, self.tokens + 1) / (
            self.tokens + self.vocabulary + 1
        )
        for history_length in range(1, self.order):
            history_counts = _lag_values(Ragged(counts, tokens.offsets), self.texts)
            # An n-gram cannot be more frequent than its prefix or suffix. This bound saves probes
            # and eliminates most false positives.
            upper_bounds = np.minimum(counts, history_counts)
            candidates = np.flatnonzero(upper_bounds >= (self.min_count + 1) / 2)
            estimates = expected_counts(
                lookup_levels(history_length, candidates), self.min_count
            )
            counts = np.zeros(len(counts))
            counts[candidates] = np.minimum(estimates, upper_bounds[candidates])
            probs += (
                HISTORY_WEIGHT
                * (counts - history_counts * probs)
                / (history_counts + HISTORY_PRIOR)
            )
        return tokens.sums(np.log10(probs))


@dataclass(frozen=True)
class ProbedCorpus:
    """A corpus (``docs``) partitioned into ``bundles``, with its filter responses (``answers``)."""

    docs: DataFrame
    bundles: Bundles
    answers: DataFrame


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model.

    ``segments`` is the filter, materialized as a table of ``bucket`` and ``bits``, and ``size`` is
    its size in bytes.
    """

    smoothing: Smoothing
    space: KeySpace
    segments: DataFrame
    size: int
    probed: ProbedCorpus | None = None


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 2,
    is_training: Column | None = None,
) -> NgramModel:
    """Count the n-grams of all texts and store the counts in a filter sized to the data.

    All unigrams are stored. Longer n-grams are stored if they occur at least ``min_count`` times.

    To train on and score the same corpus, pass the whole corpus, including ``doc_id``, and select
    the training rows with ``is_training``. Each segment is then probed in the task that builds it,
    so the n-grams are shuffled once for both steps and the filter is never transferred.
    `score_texts` reuses the responses when given the same DataFrame, whose rows must not have
    changed.
    """
    if order < 1 or min_count < 1:
        raise ValueError("order and min_count must be at least 1")
    use_small_batches(docs.sparkSession)
    training_docs = docs if is_training is None else docs.where(is_training)
    texts = training_docs.select(text_bytes().alias("text"))
    n_texts, train_bytes = _count_rows_and_bytes(texts)
    key_space = KeySpace.holding(
        order * (train_bytes // BYTES_PER_WORD + n_texts), MIN_SEGMENTS
    )
    first_hop = key_space.first_leg

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task may chunk its input differently, so route all of a partition's chunks
        # through the same relays.
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            for chunk in chunk_slices(
                Ragged.of_bytes(batch["text"]).offsets, LARGE_CHUNK_BYTES
            ):
                ngrams = _ngram_fingerprints(_tokenize(batch["text"][chunk]), order)
                yield from first_hop.pack(
                    partition_id, ngrams.ravel(), None
                ).to_batches()

    def extract_keys(bundle: pa.Table):
        tokens = _tokenize(bundle["text"])
        weights = np.repeat(bundle["is_training"].to_numpy(), tokens.lengths)
        return _ngram_fingerprints(tokens, order).ravel(), np.tile(weights, order)

    # Buckets are sized for the training set and cannot hold the keys of a much larger corpus.
    should_probe = (
        is_training is not None
        and (corpus_bytes := estimate_text_bytes(docs)) <= 2 * train_bytes
    )
    if should_probe:
        bundles = Bundles(
            _wrap_with_text(docs, is_training.eqNullSafe(True)),
            corpus_bytes,
            PARTITION_KEYS,
        )
        router = bundles.send(extract_keys, key_space)
    else:
        router = PacketRouter(
            texts.mapInArrow(count_ngrams, PACKET_SCHEMA),
            train_bytes // LARGE_CHUNK_BYTES,
            key_space,
        )

    schema = StructType.fromDDL(
        f"{RESPONSE_SCHEMA}, bits binary, tokens long, vocabulary long"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_bucket_segment(packets: pa.Table) -> pa.Table:
        keys, counts, key_indices = key_space.tally(packets)
        is_unigram = (keys & 1 == 1) & (counts > 0)
        segment = build_segment(
            keys, quantise(counts, np.where(is_unigram, 1, min_count))
        )
        totals = {
            "tokens": int(counts[is_unigram].sum()),
            "vocabulary": int(is_unigram.sum()),
        }
        rows = [
            {
                "bucket": packets["bucket"][0].as_py(),
                "bits": segment.tobytes(),
                **totals,
            }
        ]
        if should_probe:
            rows += key_space.answer(
                packets, _probe_segment(segment, keys)[key_indices]
            ).to_pylist()
        return pa.Table.from_pylist(rows, arrow_schema)

    with eager_shuffle_cleanup(docs.sparkSession):
        bucket_results = materialize(
            router.buckets.applyInArrow(build_bucket_segment, schema)
        )
    segments = bucket_results.where(isnull("bundle"))
    probed = None
    if should_probe:
        responses = bucket_results.where(isnotnull("bundle")).select(
            "bundle", "bucket", "counts"
        )
        probed = ProbedCorpus(docs, bundles, router.back(responses, np.int8))
    totals = (
        zeroifnull(F.sum(c)) for c in ("tokens", "vocabulary", octet_length("bits"))
    )
    n_tokens, vocab_size, filter_bytes = segments.agg(*totals).first()
    smoothing = Smoothing(order, min_count, n_texts, n_tokens, vocab_size)
    return NgramModel(
        smoothing, key_space, segments.select("bucket", "bits"), filter_bytes, probed
    )


def score_texts(
    docs: DataFrame, model: NgramModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add ``n_tokens`` and ``score``, a log10 probability, to rows with ``doc_id`` and ``text``.

    Scores are the same whether the filter was probed during training, is broadcast, or stays
    partitioned because it exceeds ``broadcast_bytes``.
    """
    if model.probed and model.probed.docs is docs:
        return _score_from_responses(model.probed, model.smoothing)
    if model.size > broadcast_bytes:
        return _score_with_partitioned_filter(docs, model)
    smoothing = model.smoothing
    key_space = model.space
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        vars(_collect_filter(model))
    )

    def score_batch(texts: pa.Array) -> dict:
        segments = Ragged(**broadcast_filter.value)
        tokens = _tokenize(texts)
        ngrams = _ngram_fingerprints(tokens, smoothing.order)

        def lookup_levels(history_length: int, positions: np.ndarray) -> np.ndarray:
            encoded = pa.array(ngrams[history_length, positions]).dictionary_encode()
            keys = encoded.dictionary.to_numpy()
            levels = probe_levels(
                segments, key_space.bucket_of(keys), keys.astype(key_space.dtype)
            )
            return levels[encoded.indices.to_numpy()]

        scores = smoothing.log10_probabilities(tokens, lookup_levels)
        return {"n_tokens": tokens.lengths, "score": scores}

    return with_arrow_columns(
        docs, [text_bytes()], score_batch, "n_tokens long, score double"
    )


def unigram_baseline(
    docs: DataFrame, is_training: Column, size_bytes: int | None = None
) -> DataFrame:
    """Compute exact add-one unigram baseline scores, trained on the rows matching ``is_training``.

    Requires ``doc_id`` and ``text``. Drops ``text`` and adds ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens`` (N) and ``base_score``, the sum of log10((c + 1) / (N + V + 1))
    for training vocabulary size V. If ``docs`` is expensive to compute, pass its
    `estimate_text_bytes` as ``size_bytes`` so that it is evaluated only once.
    """

    def extract_keys(bundle: pa.Table):
        tokens = _tokenize(bundle["text"])
        return tokens.values, np.repeat(
            bundle["is_training"].to_numpy(), tokens.lengths
        )

    def aggregate_token_stats(bundle: pa.Table, lookup_counts) -> pa.Table:
        tokens = _tokenize(bundle["text"])
        counts = lookup_counts(tokens.values)
        columns = {
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums(counts > 0),
            "log_counts": tokens.sums(np.log10(counts + 1.0)),
            # 1 / count sums to 1 per distinct training token, so the training set sums to V.
            "novelty": tokens.sums(1 / np.maximum(counts, 1)),
        }
        return pa.table(
            {"row": bundle["row"], "is_training": bundle["is_training"], **columns}
        )

    wrapped = wrap_rows(
        docs,
        doc_id=col("doc_id"),
        text=text_bytes(),
        is_training=is_training.eqNullSafe(True),
    ).withColumn("row", col("row").dropFields("text"))
    bundles = Bundles(
        wrapped,
        estimate_text_bytes(docs) if size_bytes is None else size_bytes,
        PARTITION_KEYS,
    )
    key_space = KeySpace.holding(
        bundles.size // BYTES_PER_WORD, bundles.width, np.uint64
    )
    fields = "is_training boolean, n_tokens long, n_known long, log_counts double, novelty double"
    doc_stats = materialize(
        bundles.with_corpus_counts(
            extract_keys,
            key_space,
            aggregate_token_stats,
            _wrapped_schema(wrapped, fields),
        )
    )
    totals = (
        doc_stats.where("is_training")
        .agg(F.sum("n_tokens"), F.sum("novelty"))
        .fillna(0)
    )
    n_tokens, vocab_size = totals.first()
    log_denominator = float(np.log10(n_tokens + round(vocab_size) + 1))
    new_columns = {
        "train_tokens": lit(n_tokens).cast("long"),
        "base_score": col("log_counts") - col("n_tokens") * log_denominator,
    }
    return unwrap_rows(
        doc_stats.withColumns(new_columns), "n_tokens", "n_known", *new_columns
    )


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate total text bytes for partition sizing, counting each end token as one word."""
    n_texts, n_bytes = _count_rows_and_bytes(docs.select(text_bytes().alias("text")))
    return n_bytes + n_texts * BYTES_PER_WORD


def _score_with_partitioned_filter(docs: DataFrame, model: NgramModel) -> DataFrame:
    smoothing = model.smoothing
    key_space = model.space

    def extract_keys(bundle: pa.Table):
        return (
            _ngram_fingerprints(_tokenize(bundle["text"]), smoothing.order).ravel(),
            None,
        )

    def probe_bucket(packets: pa.Table, segment: pa.Table) -> pa.Table:
        bits = Ragged.of_bytes(segment["bits"]).values.view(np.uint64)
        return key_space.answer(
            packets, _probe_segment(bits, key_space.keys_in(packets).values)
        )

    def probe_filter(buckets: GroupedData) -> DataFrame:
        segments = group_evenly(model.segments, "bucket", key_space.buckets)
        return buckets.cogroup(segments).applyInArrow(probe_bucket, RESPONSE_SCHEMA)

    bundles = Bundles(
        _wrap_with_text(docs, lit(False)), estimate_text_bytes(docs), PARTITION_KEYS
    )
    responses = bundles.ask(extract_keys, key_space, probe_filter, np.int8)
    return _score_from_responses(ProbedCorpus(docs, bundles, responses), smoothing)


def _score_from_responses(corpus: ProbedCorpus, smoothing: Smoothing) -> DataFrame:
    def score_bundle(bundle: pa.Table, lookup_key_levels) -> pa.Table:
        tokens = _tokenize(bundle["text"])
        ngrams = _ngram_fingerprints(tokens, smoothing.order)
        levels = lookup_key_levels(ngrams.ravel()).reshape(ngrams.shape)
        scores = smoothing.log10_probabilities(
            tokens, lambda n, positions: levels[n, positions]
        )
        new_columns = {"n_tokens": tokens.lengths, "score": scores}
        return pa.table({"row": bundle["row"], "text": bundle["text"], **new_columns})

    row, has_text = col("row"), col("row.text")
    text_type = corpus.docs.select("text").schema[0].dataType
    wrapped = _wrap_with_text(corpus.docs, lit(False))
    schema = _wrapped_schema(wrapped, "text binary, n_tokens long, score double")
    scored = corpus.bundles.receive(corpus.answers, np.int8, score_bundle, schema)
    restored = row.withField(
        "text", when(has_text, col("text").cast("string").cast(text_type))
    )
    return unwrap_rows(scored.withColumn("row", restored), "n_tokens", "score")


def _wrap_with_text(docs: DataFrame, is_training: Column) -> DataFrame:
    """Wrap rows, replacing ``row.text`` with a not-null flag to avoid shuffling the text twice."""
    wrapped = wrap_rows(
        docs, doc_id=col("doc_id"), text=text_bytes(), is_training=is_training
    )
    return wrapped.withColumn(
        "row", col("row").withField("text", isnotnull("row.text"))
    )


def _probe_segment(segment: np.ndarray, keys: np.ndarray) -> np.ndarray:
    single_segment = Ragged(segment, lengths_to_offsets([len(segment)]))
    return probe_levels(single_segment, np.zeros(len(keys), int), keys)


def _collect_filter(model: NgramModel) -> Ragged:
    """Collect the filter segments into one array on the driver, one partition at a time."""
    lengths = np.zeros(model.space.buckets, np.int64)
    for bucket, n_bytes in model.segments.select(
        "bucket", octet_length("bits")
    ).collect():
        lengths[bucket] = n_bytes // 8
    segments = Ragged.of_lengths(np.empty(model.size // 8, np.uint64), lengths)
    for bucket, bits in model.segments.toLocalIterator():
        segments[bucket][:] = np.frombuffer(bits, np.uint64)
    return segments


def _count_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    return df.agg(count("*"), zeroifnull(F.sum(octet_length("text")))).first()


def _wrapped_schema(wrapped: DataFrame, fields: str) -> StructType:
    return StructType([wrapped.schema["row"], *StructType.fromDDL(fields)])


def _tokenize(texts: pa.Array) -> Ragged:
    return pad_rows(word_fingerprints(Ragged.of_bytes(texts)), 0, 1)


def _ngram_fingerprints(tokens: Ragged, order: int) -> np.ndarray:
    """Return a matrix whose row n holds the fingerprint of the (n+1)-gram ending at each token.

    Unigram fingerprints are odd and all others are even.
    """
    ngrams = np.empty((order, len(tokens.values)), np.uint64)
    ngrams[0] = tokens.values | 1
    for length in range(1, order):
        histories = _lag_values(Ragged(ngrams[length - 1], tokens.offsets), 2 * length)
        ngrams[length] = extend_ngrams(histories, tokens.values) >> 1 << 1
    return ngrams


def _lag_values(rows: Ragged, fill_value: int) -> np.ndarray:
    """Lag the values of each row by one, using ``fill_value`` for the first position."""
    shifted = np.roll(rows.values, 1)
    shifted[rows.offsets[:-1]] = fill_value
    return shifted
