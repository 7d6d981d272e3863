"""Report queries that each apply an operator to a full table in the ``tables`` directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from cablake.llm.byte_pairs import Vocabulary, round_trip
from cablake.llm.columns import text_bytes
from cablake.llm.jaccard import JaccardJoin
from cablake.llm.language import fit_languages, identify_languages
from cablake.llm.mixing import MixConfig, plan_mix
from cablake.llm.neighbours import build_graph, search
from cablake.llm.repeats import annotate_repeated_spans
from cablake.llm.scoring import (
    score_texts,
    estimate_text_bytes,
    train_ngram_model,
    unigram_baseline,
)
from cablake.llm.sharding import assign_shards, hash_slot, write_shards
from cablake.llm.similar_vectors import find_near_duplicate_vectors
from cablake.llm.words import word_count
from cablake.llm.wrappers import extract_main_text
from cablake.sources.scratch import materialize, create_scratch_dir
from cablake.sources.tables import read_table

TRAINING_MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find every twentieth embedding's top 20 neighbours by inner product, excluding itself."""
    embeddings = read_table(spark, tables, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return search(build_graph(embeddings), queries, k=20, skip_own_id=True)


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find each embedding's matches at cosine similarity >= 0.95 and its near-duplicate cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, tables, "embeddings"), threshold=0.95
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4)
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).drop("text", "lang")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model and exact unigram counts.

    A seventh of the documents is held out of both. The trigram model keeps every training n-gram.
    """
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "text", _is_held_out(7)
    )
    is_training = ~col("held_out")
    scored = score_texts(
        docs, train_ngram_model(docs, min_count=1, is_training=is_training)
    )
    return unigram_baseline(scored, is_training, estimate_text_bytes(docs)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents to 256 shards and return each one's lookup table slot and shard.

    The shards hold full documents, in a scratch directory that lasts until the application ends.
    """
    assigned = assign_shards(read_table(spark, tables, "documents"), 256)
    output_dir = create_scratch_dir(spark, "shards") / "documents"
    write_shards(assigned, output_dir.uri)
    written = spark.read.schema(assigned.drop("slot").schema).parquet(output_dir.uri)
    return written.select("doc_id", hash_slot().alias("slot"), "shard")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled from each document under `TRAINING_MIX_CONFIG`."""
    docs = read_table(spark, tables, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return plan_mix(doc_sizes, TRAINING_MIX_CONFIG, col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Report 100-byte substring deduplication per document, with a digest of the retained bytes."""
    annotated = annotate_repeated_spans(
        read_table(spark, tables, "documents").select("doc_id", "text"), 100
    )
    n_bytes = octet_length(text_bytes()).cast("long")
    return annotated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return JaccardJoin(
        read_table(spark, tables, "documents"), percent=80, width=5
    ).components()


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return round_trip(docs, load_standard_vocabulary()).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(num_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
