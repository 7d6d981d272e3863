"""Language identification using error-correcting output codes.

Each language is assigned a codeword. For every bit, a logistic classifier on hashed byte n-grams
separates the languages with a one from those with a zero. The predicted language is the one whose
codeword has the lowest loss, with each bit weighted by its accuracy for that language (Escalera,
Pujol and Radeva, "On the decoding process in ternary error-correcting output codes"). The model is
fitted on a bounded sample and broadcast; inference uses the full text and requires no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from cablake.llm.arrays import Ragged, chunk_slices, concat_ranges
from cablake.llm.columns import unwrap_rows, with_arrow_columns, wrap_rows
from cablake.operators.ordered import top_n_per_group
from cablake.sources.scratch import materialize
from cablake.sources.tables import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
SAMPLE_SIZE = 24_000
# Training excerpt lengths in characters, varied so that the model also handles short texts.
EXCERPT_LENGTHS = (16, 32, 64, 128, 256)
MAX_EXCERPTS_PER_ROW = 40
GRAM_BYTES = 4
FEATURE_BITS = 17
# Features are extracted in chunks of this many bytes, regardless of text length.
CHUNK_SIZE = 2**17


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` (1 or -1) and ``trust`` (decoding weights) have shape (languages, bits).
    ``weights`` has shape (features, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: Ragged) -> np.ndarray:
        """Return each classifier's margin per text, which scales with sqrt(text length)."""
        chunk_counts = -(-texts.lengths // CHUNK_SIZE)
        text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        starts = texts.offsets[text_idx] + CHUNK_SIZE * concat_ranges(0, chunk_counts)
        chunks = Ragged(texts.values, np.append(starts, len(texts.values)))
        sums = np.zeros((len(texts), self.weights.shape[1]))
        lengths = np.zeros(len(texts))
        for batch in chunk_slices(chunks.offsets, CHUNK_SIZE):
            features = _hash_ngram_features(chunks.rows(batch))
            np.add.at(
                sums, text_idx[batch], _sum_feature_weights(features, self.weights)
            )
            np.add.at(lengths, text_idx[batch], features.lengths)
        return sums * _length_norm_factors(lengths)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities by loss-weighted decoding."""
        is_positive = self.codewords > 0
        losses = np.logaddexp(0, -margins) @ (self.trust * is_positive).T
        losses += np.logaddexp(0, margins) @ (self.trust * ~is_positive).T
        # Two codewords differ in about half their bits, so doubling the loss gives a logit scale.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_languages(
    train_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_size: int = SAMPLE_SIZE,
) -> LanguageModel:
    """Fit a language classifier on the labelled rows whose text contains a letter.

    At most ``sample_size`` excerpts of up to 256 characters are collected, with an equal quota per
    language. Sampling is by text hash, so it is independent of row order and partitioning, and
    duplicate texts count once.
    """
    excerpts = _sample_excerpts(train_df, text_col, label_col, sample_size)
    languages, classes = np.unique(excerpts["label"].to_pylist(), return_inverse=True)
    codewords = make_codewords(len(languages))
    features = _hash_ngram_features(Ragged.of_bytes(excerpts["excerpt"]))
    weights = _fit_bit_classifiers(features, codewords[classes])
    is_correct = np.sign(_sum_feature_weights(features, weights)) == codewords[classes]
    decoding_weights = np.ones(codewords.shape)
    np.add.at(decoding_weights, classes, is_correct)
    decoding_weights /= decoding_weights.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages.tolist()), codewords, weights, decoding_weights
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score_gap: float = 0.2,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` to every row.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Ties go to the
    language that sorts first. A text that is null or has no letters is labelled "und" with score 0
    and is not ambiguous; the same applies to every text if the model has no languages. Duplicate
    rows get the same prediction, and existing columns with these names are overwritten.
    """

    def predict_batch(texts: pa.Array) -> dict:
        labels = np.array([*model.languages, None, None], object)
        probs = np.zeros((len(texts), len(labels)))
        if model.languages:
            probs[:, :-2] = model.probabilities(model.margins(Ragged.of_bytes(texts)))
        best, second = np.argsort(-probs, kind="stable")[:, :2].T
        rows = np.arange(len(texts))
        is_scored = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
            model.languages
        )
        return {
            "lang_pred": np.where(is_scored, labels[best], UNDETERMINED),
            "score": np.where(is_scored, probs[rows, best], 0.0),
            "runner_up": np.where(is_scored, labels[second], None),
            "ambiguous": is_scored
            & (probs[rows, best] - probs[rows, second] < min_score_gap),
        }

    text_bytes = when(has_letter(text_col), col(text_col).cast("string").cast("binary"))
    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return with_arrow_columns(docs, [text_bytes], predict_batch, schema)


def filter_identified(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, leaving the rest unchanged.

    If the model has no languages, only texts without a letter are dropped.
    """
    if not model.languages:
        return docs.filter(has_letter(text_col))
    scored = identify_languages(wrap_rows(docs, text=col(text_col)), model)
    return unwrap_rows(
        scored.filter((col("lang_pred") != UNDETERMINED) & ~col("ambiguous"))
    )


def has_letter(text_col: str) -> Column:
    return col(text_col).cast("string").rlike(r"\p{L}")


def make_codewords(n_languages: int) -> np.ndarray:
    """Build one codeword of 1s and -1s per language, with large pairwise Hamming distances.

    Up to six languages use an exhaustive code, with one bit per binary split. More languages use
    the best of many random codes of 10 log2(n) balanced bits (Allwein, Schapire and Singer).
    """
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2.0 - 1, n_bits)
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def prefilter_by_hash(
    hashes: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Keep roughly the ``2 * quota`` lowest ``draw`` hashes per ``label``, given its row count.

    Hashes are uniformly distributed, so a threshold filter avoids sorting a whole language in one
    task. The probability that fewer than ``quota`` rows pass is below 1e-25.
    """
    thresholds = [
        (label, (2 * quota + 100) / count - 0.5) for label, count in counts.items()
    ]
    thresholds_df = broadcast(
        create_local_df(hashes.sparkSession, thresholds, "label string, highest double")
    )
    within_threshold = col("draw") / 2.0**64 <= col("highest")
    return hashes.join(thresholds_df, "label").filter(within_threshold).drop("highest")


def _sample_excerpts(
    train_df: DataFrame, text_col: str, label_col: str, sample_size: int
) -> pa.Table:
    rows = train_df.filter(col(label_col).isNotNull() & has_letter(text_col)).select(
        col(label_col).cast("string").alias("label"),
        col(text_col).cast("string").alias("text"),
        xxhash64(text_col).alias("draw"),
    )
    hashes = materialize(rows.select("label", "draw").distinct())
    max_labels = min(MAX_LANGUAGES, sample_size)
    counts = dict(hashes.groupBy("label").count().take(max_labels + 1))
    if len(counts) > max_labels:
        raise ValueError(
            f"over {max_labels} labels are too many for a model of languages"
        )
    quota = sample_size // max(len(counts), 1)

    lengths = array(*map(lit, EXCERPT_LENGTHS))

    def extract_excerpt(index: Column) -> Column:
        length = lengths[pmod(F.hash("draw", index), lit(len(EXCERPT_LENGTHS)))]
        n_starts = greatest(F.length("text") - length + 1, lit(1))
        return substring("text", pmod(F.hash(index, "draw"), n_starts) + 1, length)

    sampled = top_n_per_group(
        prefilter_by_hash(hashes, counts, quota), ["label"], ["draw"], quota
    ).withColumn("turns", floor(quota / F.count("*").over(Window.partitionBy("label"))))
    indices = sequence(lit(1), least("turns", lit(MAX_EXCERPTS_PER_ROW)))
    excerpts = rows.join(broadcast(sampled), ["label", "draw"]).select(
        "label",
        "draw",
        posexplode(transform(indices, extract_excerpt)).alias("turn", "excerpt"),
    )
    sort_keys = [(name, "ascending") for name in excerpts.columns]
    return excerpts.distinct().toArrow().sort_by(sort_keys)


def _hash_ngram_features(texts: Ragged) -> Ragged:
    """Hash the n-grams ending at each byte of each text.

    ASCII letters are lowercased and all other ASCII characters become spaces. Each text is
    left-padded with spaces.
    """
    data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    is_letter = (data > 127) | ((data >= ord("a")) & (data <= ord("z")))
    shifted = ngrams = np.where(is_letter, data, np.uint8(ord(" "))).astype(np.uint32)
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    features = np.empty((len(data), GRAM_BYTES), np.uint32)
    for lag in range(GRAM_BYTES):
        if lag:
            shifted = np.roll(shifted, 1)
            shifted[text_starts] = ord(" ")
            ngrams = ngrams | shifted << 8 * lag
        features[:, lag] = ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
    # Runs of digits or punctuation carry no language signal, so only their first byte counts.
    follows_letter = np.roll(is_letter, 1)
    follows_letter[text_starts] = False
    is_informative = is_letter | follows_letter
    return Ragged.of_lengths(
        features.compress(is_informative, axis=0), texts.sums(is_informative)
    )


def _sum_feature_weights(features: Ragged, weights: np.ndarray) -> np.ndarray:
    sums = np.empty((len(features), weights.shape[1]))
    ones = np.ones(features.values.size, weights.dtype)
    for row, ngrams in enumerate(features):
        sums[row] = ones[: ngrams.size] @ weights.take(ngrams.ravel(), axis=0)
    return sums


def _length_norm_factors(lengths: np.ndarray) -> np.ndarray:
    return np.maximum(lengths, 1)[:, None] ** -0.5


def _fit_bit_classifiers(
    features: Ragged,
    targets: np.ndarray,
    epochs: int = 3,
    batch_size: int = 500,
    learning_rate: float = 0.25,
) -> np.ndarray:
    """Fit one logistic regression per column of ``targets`` using AdaGrad."""
    weights = np.zeros((2**FEATURE_BITS, targets.shape[1]), np.float32)
    sum_sq_grads = np.full(weights.shape, 0.1, np.float32)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(
            rng.permutation(len(targets)), max(len(targets) // batch_size, 10)
        ):
            batch = features.take(rows)
            scaled_targets = targets[rows] * _length_norm_factors(batch.lengths)
            residuals = scaled_targets * np.exp(
                -np.logaddexp(0, scaled_targets * _sum_feature_weights(batch, weights))
            )
            feature_ids, inverse = np.unique(batch.values.ravel(), return_inverse=True)
            ngram_counts = batch.lengths * GRAM_BYTES
            grads = np.column_stack(
                [
                    np.bincount(inverse, residual.repeat(ngram_counts))
                    for residual in residuals.T
                ]
            )
            sum_sq_grads[feature_ids] += grads**2
            weights[feature_ids] += (
                learning_rate * grads / np.sqrt(sum_sq_grads[feature_ids])
            )
    return weights
