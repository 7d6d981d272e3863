"""End-to-end tests for the corpus pipeline, using documents with injected defects."""

import pytest

import corpus_pipeline
from cablake.llm.byte_pairs import decode
from cablake.llm.queries import load_standard_vocabulary
from cablake.sources.scratch import materialize
from cablake.sources.tables import create_local_df
from tests.llm.builders import make_text, with_colliding_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_remove_injected_defects_and_preserve_clean_documents(spark):
    clean_texts = {n: make_text(n, 120) for n in range(20)}
    passage = clean_texts[3][100:600]
    dirty_texts = {
        20: None,
        21: "1234 5678",
        22: clean_texts[1],
        23: f"{clean_texts[2]} and more",
        24: f"{make_text(50, 20_000)}<{passage}>",
        None: make_text(51, 30),
    }
    texts = [*(clean_texts | dirty_texts).items(), (0, clean_texts[0])]
    rows = [
        (n, text, "xx" if n else None, n and f"s{n % 3}" or None, None)
        for n, text in texts
    ]
    docs = with_colliding_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    stage_outputs = []
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == expected_dtypes
        stage_outputs.append(docs.collect())
    identified, deduplicated, trimmed, mixed = (
        {row.doc_id: row.text for row in output} for output in stage_outputs
    )

    assert identified.keys() == {*clean_texts, 22, 23, 24, None}
    assert deduplicated.keys() == {*clean_texts, 24, None}
    assert trimmed == deduplicated | {24: dirty_texts[24].replace(passage, "")}
    assert all(row.n_chars == len(row.text) for row in stage_outputs[2])
    assert mixed.items() <= trimmed.items()
    assert len(stage_outputs[1]) == len(deduplicated) < len(stage_outputs[3])

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    decoded_rows = decode(encoded_df, load_standard_vocabulary()).collect()
    assert sorted(row.decoded.decode() for row in decoded_rows) == sorted(
        row.text for row in stage_outputs[3]
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["no rows", "all null"])
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    create_local_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_tokenizes_sample_documents(spark, sample_tables):
    result = corpus_pipeline.run(spark, sample_tables()).collect()
    assert result
    assert all(0 < row.n_tokens == len(row.token_ids) for row in result)
