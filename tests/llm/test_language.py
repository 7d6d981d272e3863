"""Test language identification on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cablake.llm import queries
from cablake.llm.language import (
    LanguageModel,
    fit_languages,
    identify_languages,
    filter_identified,
    make_codewords,
    prefilter_by_hash,
)
from cablake.operators.ordered import top_n_per_group
from cablake.sources.tables import create_local_df
from tests.llm.builders import make_documents, read_rows, with_colliding_columns

LABELLED_SCHEMA = "text string, lang string"


def make_language_text(language_id: int, seed: int, words: int = 40) -> str:
    """Generate text in a synthetic language defined by twelve random syllables."""
    rng = Random(language_id)
    syllables = [rng.choice("bdfgklmnprst") + rng.choice("aeiouäé") for _ in range(12)]
    rng.seed(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words))


def make_training_samples(num_languages: int) -> list[tuple[str, str]]:
    return [
        (make_language_text(n % num_languages, n), f"l{n % num_languages:02}")
        for n in range(15 * num_languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "l00"), ("123", "digits"), (make_language_text(0, 0), None)]
    return fit_languages(
        create_local_df(spark, make_training_samples(3) + invalid_rows, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 60])
def test_decoding_corrects_bit_errors(languages):
    codewords = make_codewords(languages)
    num_bits = codewords.shape[1]
    min_distance = (
        num_bits - (codewords @ codewords.T)[np.triu_indices(languages, 1)].max()
    ) // 2
    assert min_distance >= 4
    corrupted = codewords.copy()
    corrupted[:, : int(min_distance - 1) // 2] *= -1
    decoder = LanguageModel(
        (), codewords, np.empty(0), np.full(codewords.shape, 1 / num_bits)
    )
    assert decoder.probabilities(corrupted).argmax(axis=1).tolist() == list(
        range(languages)
    )


@pytest.mark.parametrize("languages", [1, 2, 12])
def test_identifies_language_of_unseen_texts(spark, languages):
    fitted_model = fit_languages(
        create_local_df(spark, make_training_samples(languages), LABELLED_SCHEMA)
    )
    docs = make_documents(
        spark, [make_language_text(n, 999, words=15) for n in range(languages)]
    )
    predictions = identify_languages(docs, fitted_model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        f"l{n:02}" for n in range(languages)
    ]
    assert not any(row.ambiguous for row in predictions)


def test_training_ignores_row_order_and_duplicates(spark, model):
    refitted_model = fit_languages(
        create_local_df(
            spark, make_training_samples(3)[::-1] * 2, LABELLED_SCHEMA
        ).repartition(5)
    )
    assert refitted_model.languages == model.languages == ("l00", "l01", "l02")
    assert np.array_equal(refitted_model.weights, model.weights)


def test_prefilter_downsamples_large_language_without_losing_top_n_rows(spark):
    hashed_df = spark.range(200_000).selectExpr(
        "IF(id < 70, 'a', 'b') label", "xxhash64(id) draw"
    )
    candidates = set(
        prefilter_by_hash(hashed_df, {"a": 70, "b": 199_930}, 2_000).collect()
    )
    assert (
        set(
            top_n_per_group(hashed_df, ["label"], ["draw"], 2_000)
            .drop("rank")
            .collect()
        )
        <= candidates
    )
    assert len(candidates) < 4_500


def test_training_rejects_more_labels_than_sample_size(spark):
    with pytest.raises(ValueError, match="too many"):
        fit_languages(
            create_local_df(spark, make_training_samples(3), LABELLED_SCHEMA),
            sample_size=2,
        )


def test_classifies_full_text_and_filters_out_uncertain_predictions(spark, model):
    bilingual_text = (
        f"{make_language_text(0, 1, 500)} {make_language_text(1, 1, 30_000)}"
    )
    texts = [
        None,
        "",
        "12 + 3",
        "漢字",
        bilingual_text,
        make_language_text(2, 5),
        make_language_text(2, 5),
    ]
    docs = with_colliding_columns(make_documents(spark, texts)).withColumn(
        "Score", lit("mine")
    )
    predictions_df = identify_languages(docs, model).orderBy("doc_id")
    predictions = predictions_df.select(
        "lang_pred", "score", "runner_up", "ambiguous"
    ).collect()
    assert predictions[:3] == [("und", 0, None, False)] * 3
    assert predictions[3].ambiguous
    assert [row.lang_pred for row in predictions[4:]] == ["l01", "l02", "l02"]
    assert predictions[5] == predictions[6]
    assert (
        sorted(filter_identified(docs, model).collect())
        == docs.filter("doc_id > 3").collect()
    )


def test_empty_model_predicts_undetermined_and_only_drops_texts_without_letters(spark):
    empty_model = fit_languages(create_local_df(spark, [], LABELLED_SCHEMA))
    docs = make_documents(spark, ["abc", "1"])
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert filter_identified(docs, empty_model).collect() == [(0, "abc")]


def test_empty_input_returns_no_rows(spark, model):
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    data_dir = sample_tables("0.01")
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    eval_rows = [row for row in predictions if row.held_out and row.lang_pred != "und"]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in eval_rows]) > 0.97
    )
