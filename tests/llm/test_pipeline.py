from random import Random

import duckdb
import pytest
from loanloom.llm import queries, queries_sql
from tests.llm.corpora import load_reference_tokenizer, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.highest_inner_products,
        queries.source_divergences,
        queries.top_collocations,
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).fetchall()
    assert sorted(map(tuple, query(spark, corpus_dir).collect())) == sorted(expected)
