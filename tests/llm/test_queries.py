"""Test every query on empty and all-null tables whose column names collide with its output."""

import pytest
from pyspark.sql.functions import lit

from cablake.llm import queries
from cablake.sources.tables import create_local_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
RESULT_NAMES = (
    "held_out score size target taken shard n_tokens component_id kept rank".split()
)
EXPECTED_NULL_TABLE_ROWS = {
    queries.nearest_embeddings: [],
    queries.near_duplicate_embeddings: [(1, 0, 1, True)],
    queries.document_languages: [(1, False, "und", 0, None, False)] * 2,
    queries.document_scores: [(1, True, 1, 0, 0, 0, 0)] * 2,
    queries.source_mix: [(1, 0, 0, 0, 0, None, 0)] * 2,
    queries.repeated_passages: [(1, 0, 0, 0)] * 2,
    queries.page_texts: [(1, None, "", 0)] * 2,
    queries.document_tokens: [(1, 0)] * 2,
    queries.document_shards: [(1,)] * 2,
    queries.near_duplicate_documents: [(1, 0, 1)],
}


@pytest.fixture(scope="module", params=[0, 2], ids=["no rows", "a null row twice"])
def bare_tables(spark, tmp_path_factory, request):
    data_dir = tmp_path_factory.mktemp("bare")
    for name, schema in SCHEMAS.items():
        df = create_local_df(
            spark, [(1, *[None] * schema.count(","))] * request.param, schema
        )
        colliding_df = df.withColumns({column: lit("mine") for column in RESULT_NAMES})
        colliding_df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), request.param


@pytest.mark.parametrize("query", EXPECTED_NULL_TABLE_ROWS)
def test_query_handles_empty_and_all_null_tables(spark, bare_tables, query):
    data_dir, num_rows = bare_tables
    hash_columns = ("kept_sha256", "ids_sha256", "decoded_sha256", "slot", "shard")
    result = query(spark, data_dir).drop(*hash_columns).collect()
    assert result == (EXPECTED_NULL_TABLE_ROWS[query] if num_rows else [])
