"""Preprocessing pipeline that converts raw documents to token IDs for training.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve their input columns. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cablake.llm.byte_pairs import encode
from cablake.llm.jaccard import JaccardJoin
from cablake.llm.language import fit_languages, filter_identified
from cablake.llm.mixing import build_mix
from cablake.llm.queries import TRAINING_MIX_CONFIG, load_standard_vocabulary
from cablake.llm.repeats import deduplicate_substrings
from cablake.session import get_session
from cablake.sources.scratch import materialize
from cablake.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels and drop null, letterless or ambiguous texts."""
    return filter_identified(docs, fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates, and one row per ID.

    Rows with a null ID and texts without words are not clustered and are retained.
    """
    return JaccardJoin(docs, percent=80, width=5).deduplicated()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first, and recompute ``n_chars``.

    Documents reduced to only whitespace are dropped. Rows with a null text or ID pass through
    unchanged.
    """
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicate_substrings(docs, 100).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, treating null as its own source."""
    return build_mix(docs, TRAINING_MIX_CONFIG)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return encode(docs, load_standard_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
