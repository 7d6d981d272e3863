"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cablake.llm import queries
from cablake.llm.byte_pairs import Vocabulary, decode, encode
from cablake.llm.rank_queue import NO_MERGE, RankQueue
from cablake.sources.tables import create_local_df
from tests.comparison import get_physical_plan
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    read_rows,
    with_colliding_columns,
)


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    return vocabulary.encode(pa.array(texts, pa.binary())).to_lists().to_pylist()


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_standard_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_tiktoken_encoding(vocabulary)


def test_rank_queue_pops_in_order_across_all_bitmap_levels():
    queue, popped = RankQueue(300_000), []
    queue.push(
        np.array([299_999, 64, NO_MERGE, 4096, 64, 0]), np.array([0, 5, 2, 3, 1, 4])
    )
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, positions.tolist()))
        if rank == 4096:
            queue.push(np.array([63]), np.array([9]))
    assert popped == [(0, [4]), (64, [1, 5]), (4096, [3]), (63, [9]), (299_999, [0])]


@given(
    texts=st.lists(st.text(st.characters(max_codepoint=0x52F)) | st.text(" \n'sa1="))
)
@settings(deadline=None, max_examples=60)
def test_token_ids_match_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_token_ids_match_tiktoken_with_random_merge_ranks(seed):
    rng = Random(seed)
    words = [
        bytes(word) for size in (2, 3, 4, 5) for word in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(words, 40)
    random_vocabulary = Vocabulary.of_ranks(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = ["".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(40)]
    assert encode_texts(random_vocabulary, texts) == make_tiktoken_encoding(
        random_vocabulary
    ).encode_ordinary_batch(texts)


def test_edge_case_and_long_texts_round_trip_without_shuffle(
    spark, vocabulary, library
):
    long_word = make_text(0, 8_000).replace(" ", "")
    whitespace_text = "a\x1c\x1f \x85 \u200b\u3000\ufeff b  \n\n"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        whitespace_text,
        "漢字 ٣",
        "a" * 40_001,
        long_word,
    ]
    encoded_df = encode(
        with_colliding_columns(make_documents(spark, texts)), vocabulary
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    rows = decode(encoded_df, vocabulary).orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert all(
        row.n_tokens == len(row.token_ids) and row.computed == "mine" for row in rows
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [([64, 65],), (None,), ([64, 50_256],), ([-1],), ([None],)]
    decoded_df = decode(
        create_local_df(spark, rows, "token_ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
    ]


def test_encode_handles_empty_input(spark, vocabulary):
    assert encode(make_documents(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of_ranks({b"a": 0})


def test_document_tokens_query_matches_tiktoken_on_sample_data(
    spark, sample_tables, library
):
    expected = []
    for row in read_rows(sample_tables(), "documents"):
        token_ids = np.array(library.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert sorted(queries.document_tokens(spark, sample_tables()).collect()) == sorted(
        expected
    )
