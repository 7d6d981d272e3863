"""Test n-gram model scores against exact counts, and verify the count filter's one-sided error."""

import math
import time
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from cablake.llm import queries
from cablake.llm.arrays import Ragged
from cablake.llm.count_filter import build_segment, probe_levels, quantise
from cablake.llm.scoring import (
    HISTORY_PRIOR,
    HISTORY_WEIGHT,
    score_texts,
    train_ngram_model,
    unigram_baseline,
)
from cablake.sources.tables import create_local_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    read_rows,
    with_colliding_columns,
    split_words,
)


def expected_baseline(texts: list, training_texts: list) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    counts_per_text = (
        [counts[token] for token in [*split_words(text), None]] for text in texts
    )
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(
                sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
            ),
        )
        for token_counts in counts_per_text
    ]


def chain(seed: int, words: int = 60) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, state = Random(seed), seed % 30
    return " ".join(
        f"w{(state := (state * 7 + rng.randrange(2)) % 30)}" for _ in range(words)
    )


def test_count_filter_never_underestimates_and_rarely_overestimates():
    keys = np.arange(200_000, dtype=np.uint32)
    levels = quantise(np.where(keys % 2, 0, 100_000 // (keys // 2 + 1)), 1)
    assert quantise(np.array([0, 1, 2, 3, 4, 7, 8]), 2).tolist() == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
    ]
    segment = build_segment(keys, levels)
    estimated_levels = probe_levels(
        Ragged.of_lengths(segment, [len(segment)]), np.zeros(len(keys), int), keys
    )
    assert (estimated_levels >= levels).all()
    assert (estimated_levels > levels).mean() < 0.01


def test_scores_match_reference_smoothing_of_exact_counts(spark):
    def extract_ngrams(text):
        tokens = ["<", "<", *split_words(text), ">"]
        return [
            [tuple(tokens[pos - n : pos + 1]) for n in range(3)]
            for pos in range(2, len(tokens))
        ]

    def get_quantised_count(ngram):
        if counts[ngram] < min(len(ngram), 2):
            return 0
        lower_bound = 2 ** (counts[ngram].bit_length() - 1)
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def expected_score(text):
        log_prob = 0
        history_counts = [len(training_texts)] * 2
        for ngrams in extract_ngrams(text):
            current_counts = [get_quantised_count(ngrams[0])]
            prob = (current_counts[0] + 1) / (61 * len(training_texts) + 31 + 1)
            for ngram, history_count in zip(ngrams[1:], history_counts):
                current_counts.append(
                    min(get_quantised_count(ngram), current_counts[-1], history_count)
                )
                prob += (
                    HISTORY_WEIGHT
                    * (current_counts[-1] - history_count * prob)
                    / (history_count + HISTORY_PRIOR)
                )
            log_prob = log_prob + math.log10(prob)
            history_counts = current_counts
        return log_prob

    training_texts = [chain(seed) for seed in range(200)]
    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    texts = [chain(999), " ".join(sorted(chain(999).split())), make_text(0, 60)]
    model = train_ngram_model(make_documents(spark, training_texts))
    scores = [
        row.score for row in score_texts(make_documents(spark, texts), model).collect()
    ]
    assert scores == pytest.approx([expected_score(text) for text in texts], rel=0.03)
    assert scores[0] > 0.5 * scores[1] > 0.5 * scores[2]


def test_scores_match_with_and_without_broadcast(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_text(0, 50_000),
        *map(chain, range(20)),
    ]
    docs = with_colliding_columns(make_documents(spark, texts))
    model = train_ngram_model(docs.filter("doc_id % 2 = 1"))
    broadcast_rows = sorted(score_texts(docs, model).collect())
    assert len(broadcast_rows) == len(texts)
    assert all(
        -math.inf < row.score < 0 and row.bundle == "mine" for row in broadcast_rows
    )
    assert (
        sorted(score_texts(docs, model, broadcast_bytes=0).collect()) == broadcast_rows
    )


@pytest.mark.parametrize("direct_buckets", [100, 1], ids=["directly", "by relays"])
def test_lookups_precomputed_in_training_give_same_scores_without_filter_segments(
    spark, monkeypatch, direct_buckets
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(chain, range(20))]
    rows = [*enumerate(texts), *[(1, make_text(0, 50_000))] * 2, (None, "never seen")]
    docs = with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    is_training = col("doc_id") % 3 > 0
    reference_model = train_ngram_model(docs.filter(is_training), min_count=1)
    expected = Counter(score_texts(docs, reference_model).collect())

    monkeypatch.setattr("cablake.llm.bundles.MAX_DIRECT_BUCKETS", direct_buckets)
    model = train_ngram_model(docs, min_count=1, is_training=is_training)
    assert model.smoothing == reference_model.smoothing
    assert sorted(model.segments.collect()) == sorted(
        reference_model.segments.collect()
    )
    assert (
        Counter(score_texts(docs, replace(model, segments=None)).collect()) == expected
    )
    unseen_docs = make_documents(spark, [chain(999)])
    assert (
        score_texts(unseen_docs, model).collect()
        == score_texts(unseen_docs, reference_model).collect()
    )


def test_small_training_fraction_skips_precomputing_corpus_lookups(spark):
    docs = make_documents(spark, list(map(chain, range(20))))
    is_training = col("doc_id") == 0
    model = train_ngram_model(docs, is_training=is_training)
    assert model.probed is None
    assert (model.smoothing.texts, model.smoothing.tokens) == (1, 61)


def test_training_cleans_up_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    existing_paths = {file.getPath() for file in as_list(disk_manager.getAllFiles())}

    def get_leftover_bytes():
        return sum(
            f.length()
            for f in as_list(disk_manager.getAllFiles())
            if f.getPath() not in existing_paths
        )

    model = train_ngram_model(
        make_documents(spark, [make_text(0, 50_000)]), min_count=1
    )
    deadline = time.monotonic() + 5
    while get_leftover_bytes() > model.size / 10 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_leftover_bytes() <= model.size / 10


def test_count_filter_size_scales_with_corpus(spark):
    small_model, large_model = (
        train_ngram_model(make_documents(spark, [make_text(0, n)]))
        for n in (2_000, 20_000)
    )
    assert large_model.size > 5 * small_model.size


def test_baseline_counts_are_exact_for_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "X x É", make_text(0, 50_000), make_text(0, 100)]
    rows = [*enumerate(texts), (20, "x y"), (20, "x y"), (None, "y z")]
    docs = with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    baseline_df = unigram_baseline(docs, col("doc_id") % 2 == 0).orderBy(
        asc_nulls_last("doc_id")
    )
    training_texts = [text for doc_id, text in rows[:-1] if doc_id % 2 == 0]
    metrics_df = baseline_df.select("n_tokens", "n_known", "train_tokens", "base_score")
    assert metrics_df.collect() == expected_baseline(
        [text for _, text in rows], training_texts
    )


def test_empty_training_set_gives_zero_log_probability(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, ["a b"])
    model = train_ngram_model(empty_docs)
    assert score_texts(docs, model).collect() == [(0, "a b", 3, 0)]
    assert unigram_baseline(docs, lit(False)).collect() == [(0, 3, 0, 0, 0)]
    assert unigram_baseline(score_texts(empty_docs, model), lit(True)).collect() == []


def test_model_outperforms_baseline_on_held_out_sample_data(spark, sample_tables):
    data_dir = sample_tables("0.01")
    texts = dict(
        sorted((row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents"))
    )
    training_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    result = sorted(queries.document_scores(spark, data_dir).collect())
    assert [row[2:6] for row in result] == expected_baseline(
        texts.values(), training_texts
    )
    held_out_rows = [row for row in result if row.held_out]
    assert len(held_out_rows) == len(texts) - len(training_texts)
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_document_scores_retains_singleton_ngrams(spark, tmp_path):
    held_out_ids = [n for n in range(100) if zlib.crc32(b"%d" % n) % 7 == 2]
    rows = [(0, "a b c d"), (held_out_ids[0], "a b c d"), (held_out_ids[1], "d c b a")]
    docs = create_local_df(spark, rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    training_row, seen_row, unseen_row = sorted(
        queries.document_scores(spark, str(tmp_path)).collect()
    )
    assert not training_row.held_out and seen_row.held_out and unseen_row.held_out
    assert seen_row.base_score == pytest.approx(unseen_row.base_score)
    assert seen_row.score > unseen_row.score + 0.01
