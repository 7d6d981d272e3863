"""Test data builders for synthetic documents and embeddings."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cablake.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\0\0",
    "12 34",
    "É é\u00a0e \U0001f695",
    "a" * 300,
]
# Column names that collide with the operators' internal temporary columns.
COLLIDING_COLS = "row computed bundle digest size key spans entry draw whole host vector source_0".split()


def make_text(seed: int, num_words: int) -> str:
    """Generate a text of random words that is unique to ``seed``."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopéü", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def embeddings(spark: SparkSession, vectors: list) -> DataFrame:
    return create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in [*COLLIDING_COLS, "odd.name"]})


def read_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def label_components(node_ids, edges) -> dict[int, int]:
    """Find connected components by propagating the minimum ID along edges until convergence."""
    labels = {node_id: node_id for node_id in node_ids}
    while unresolved_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unresolved_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
