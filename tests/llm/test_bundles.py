"""Tests that direct and relayed fingerprint shuffles produce the same results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cablake.llm.bundles import Bundles, KeySpace
from cablake.llm.jaccard import JaccardJoin
from cablake.llm.repeats import find_repeated_spans
from cablake.llm.scoring import score_texts, train_ngram_model
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents, make_text
from tests.llm.test_jaccard import mutate_text, expected_components
from tests.llm.test_repeats import expected_spans

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(mutate_text(make_text(n % 7, 200), n, n % 5) for n in range(60)),
]


@pytest.fixture
def use_relays(monkeypatch):
    return lambda: monkeypatch.setattr("cablake.llm.bundles.MAX_DIRECT_BUCKETS", 1)


def test_packets_batch_many_fingerprints_at_100_tb_scale():
    fingerprints = np.random.default_rng(0).integers(2**64, size=10**6, dtype=np.uint64)
    packets = KeySpace.holding(10**14 // 5, 1).first_leg.pack(0, fingerprints, None)
    assert len(fingerprints) / len(packets) > 300


def test_pack_compresses_small_counts_and_preserves_large_counts():
    rng = np.random.default_rng(0)
    key_space = KeySpace(10, np.uint64)
    fingerprints = np.sort(rng.integers(2**64, size=50_000, dtype=np.uint64))
    weights = np.append(rng.integers(3, size=49_999), 2**40)
    packets = key_space.pack(0, fingerprints, weights)
    assert packets["counts"].nbytes < len(weights)
    assert key_space.tally(packets)[1].tolist() == weights.tolist()
    assert key_space.tally(packets[:0])[1].tolist() == []


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
def test_relayed_shuffle_returns_totals_to_bundles_without_overflow(
    spark, use_relays, dtype
):
    pool = np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64)
    weight = 2**30

    def get_fingerprints(bundle):
        return pool[bundle["doc_id"].to_numpy() ** 2 % 997 % len(pool)]

    def get_weighted_fingerprints(bundle):
        return get_fingerprints(bundle), np.full(len(bundle), weight)

    def attach_totals(bundle, lookup_counts):
        totals = lookup_counts(get_fingerprints(bundle)).astype(np.int64)
        return pa.table({"doc_id": bundle["doc_id"], "total": totals})

    use_relays()
    bundles = Bundles(spark.range(900).toDF("doc_id"), 0)
    key_space = KeySpace(10, dtype)
    actual_df = bundles.with_corpus_counts(
        get_weighted_fingerprints, key_space, attach_totals, "doc_id long, total long"
    )
    keys = get_fingerprints(pa.table({"doc_id": range(900)})).tolist()
    counts = Counter(keys)
    max_count = np.iinfo(dtype).max
    expected = [
        (doc_id, min(counts[key] * weight, max_count))
        for doc_id, key in enumerate(keys)
    ]
    assert sorted(actual_df.collect()) == expected


def test_relayed_shuffle_finds_near_duplicates_and_repeated_spans(spark, use_relays):
    use_relays()
    docs = make_documents(spark, TEXTS)
    texts = dict(enumerate(TEXTS))
    assert sorted(JaccardJoin(docs).components().collect()) == expected_components(
        texts
    )
    assert sorted(find_repeated_spans(docs).collect()) == expected_spans(texts, 100)
    assert find_repeated_spans(make_documents(spark, [])).collect() == []


def test_relayed_shuffle_produces_same_ngram_model_and_scores(spark, use_relays):
    docs = make_documents(spark, TEXTS)
    direct_model = train_ngram_model(docs)
    expected = dict(score_texts(docs, direct_model).select("doc_id", "score").collect())
    use_relays()
    relayed_model = train_ngram_model(docs)
    assert sorted(relayed_model.segments.collect()) == sorted(
        direct_model.segments.collect()
    )
    scored_df = score_texts(docs, relayed_model, broadcast_bytes=0)
    assert dict(scored_df.select("doc_id", "score").collect()) == pytest.approx(
        expected
    )
