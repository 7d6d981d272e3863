"""Test substring deduplication against a brute-force reference that tracks every substring seen."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cablake.llm import queries
from cablake.llm.arrays import Ragged
from cablake.llm.minimizers import find_minimizer_spans
from cablake.llm.repeats import (
    SKEW_THRESHOLDS,
    annotate_repeated_spans,
    find_repeated_spans,
    deduplicate_substrings,
)
from cablake.llm.suffix_sort import PRIME, sort_suffixes
from cablake.session import default_settings
from cablake.sources.tables import create_local_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    read_rows,
    with_colliding_columns,
)


def expected_spans(
    texts: dict[int, str | None], length: int
) -> list[tuple[int, int, int]]:
    seen, spans = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(substring)
        spans += [(doc_id, *run.span()) for run in re.finditer(b"x+", repeat_mask)]
    return spans


small_alphabet_bytes = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=80).map(
    bytes
)


@given(small_alphabet_bytes, st.integers(1, 12), st.sampled_from([PRIME, 251]))
@example(b"\x00\x00\x00\x00\x00\xff\xff\x00\x00\xff\x00aa\x00b\xffa\x00\xff", 12, 251)
@settings(deadline=None)
def test_suffix_sort_is_exact_despite_hash_collisions(data, depth, prime):
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, is_repeat = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, np.array([len(starts)]), depth, prime
    )
    assert order.tolist() == sorted(
        starts.tolist(), key=lambda pos: data[pos : pos + depth]
    )
    substrings = [data[pos : pos + depth] for pos in order]
    assert is_repeat.tolist() == [
        a == b for a, b in zip([None, *substrings], substrings)
    ]


@given(st.lists(small_alphabet_bytes, max_size=5), st.integers(1, 4), st.integers(0, 6))
@settings(deadline=None)
def test_minimizer_spans_cover_each_window_once_with_consistent_keys(
    texts, ngram_size, extra_bytes
):
    length = ngram_size + extra_bytes
    key_by_window = {}
    covered = []
    spans = find_minimizer_spans(
        Ragged.of_bytes(pa.array(texts, pa.binary())), length, ngram_size
    )
    for text_index, start, num_windows, _, key in spans.tolist():
        for pos in range(start, start + num_windows):
            covered.append((text_index, pos))
            assert (
                key_by_window.setdefault(texts[text_index][pos : pos + length], key)
                == key
            )
    assert covered == [
        (n, pos)
        for n, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]


@pytest.mark.parametrize(
    ("length", "crowds"), [(100, SKEW_THRESHOLDS), (100, (2, 20)), (7, SKEW_THRESHOLDS)]
)
def test_finds_repeated_spans_in_duplicate_overlapping_periodic_and_long_texts(
    spark, length, crowds
):
    passage = make_text(0, 60)
    long_text = make_text(1, 30_000)
    borderline_texts = [
        f"{n}{'0123456789abcdefghijklmnopqrstuvwxyz'[::-1] * 3:.{n}}{n}"
        for n in (99, 100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{make_text(n, n)} {passage[n:]} {make_text(n + 100, 9)}"
            for n in range(2, 40)
        ),
        *(
            f"{delimiter}{text[3:-3]}{delimiter}"
            for text in borderline_texts
            for delimiter in "<>"
        ),
        *(passage[:99], passage[:100], passage[50:120], passage[120:190]),
        *(
            "ab" * 40_000,
            "0123456789" * 11 + "01234",
            f"{passage} {make_text(50, 20)} " * 3,
        ),
        *(long_text, f"{long_text[70_000:]}|{long_text[:90_000]}", long_text),
    ]
    spans_df = find_repeated_spans(make_documents(spark, texts), length, crowds)
    assert sorted(spans_df.collect()) == expected_spans(dict(enumerate(texts)), length)


def test_skewed_key_exceeding_chunk_and_batch_size_preserves_all_spans(
    spark, monkeypatch
):
    monkeypatch.setattr("cablake.llm.repeats.PIECE_BYTES", 300)
    texts = [
        f"{make_text(n % 7, 5)} {make_text(99, 25)} {make_text(n, 5)}"
        for n in range(40)
    ]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        spans = find_repeated_spans(make_documents(spark, texts)).collect()
    assert sorted(spans) == expected_spans(dict(enumerate(texts)), 100)


def test_deduplication_preserves_edge_case_rows_and_partially_matched_characters(spark):
    passage = make_text(0, 30).encode("ascii", "ignore").decode()
    rows = [
        (1, f"é{passage}é"),
        *[(2, f"©{passage}è")] * 2,
        (3, f" {passage}"),
        (None, passage),
    ]
    docs = with_colliding_columns(
        create_local_df(spark, [*rows, (4, None)], "doc_id long, text string")
    )

    annotated_rows = (
        annotate_repeated_spans(docs).orderBy("doc_id").select("kept").collect()
    )
    partial_char_bytes = b"\xc2\xa8"
    assert [row.kept for row in annotated_rows][2:] == [
        partial_char_bytes,
        partial_char_bytes,
        b" ",
        b"",
    ]
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.columns == docs.columns
    result = deduplicated_df.orderBy("doc_id").select("doc_id", "text").collect()
    assert result == [rows[4], rows[0], (2, "©è"), (2, "©è"), (4, None)]


def test_empty_input_returns_no_rows(spark):
    assert annotate_repeated_spans(make_documents(spark, [])).collect() == []


def test_repeated_passages_matches_brute_force_on_sample_data(spark, sample_tables):
    data_dir = sample_tables("0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    spans, expected = expected_spans(texts, 100), []
    for doc_id, text in sorted(texts.items()):
        data = bytearray(text.encode())
        doc_spans = [span for span in spans if span[0] == doc_id]
        original_size = len(data)
        for _, start, end in reversed(doc_spans):
            del data[start:end]
        digest = hashlib.sha256(data).hexdigest()
        expected.append(
            (doc_id, original_size, original_size - len(data), len(doc_spans), digest)
        )
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == expected
