"""Vocabulary of sources against SQL over the same tables and made-up rows."""

import duckdb
import pytest

from churnscope.llm.divergence import SOURCE_DIVERGENCE_SQL, divergence, source_divergence

KEY = ["lang", "source", "part", "rank"]


def by_sql(documents):
    with duckdb.connect() as db:
        db.register("documents", documents)
        return [tuple(r) for r in db.sql(f"SELECT lang, source, part, item, value, rank FROM ({SOURCE_DIVERGENCE_SQL})").fetchall()]


def rows(frame):
    return sorted(tuple(r) for r in frame.select("lang", "source", "part", "item", "value", "rank").collect())


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, a source without terms, a language without frequent terms, ties and repeated rows; texts are made up."""
    texts = [(f"Alpha beta b{i % 7} gämma, delta2delta", "en", f"s{i % 3}", 0) for i in range(90)]
    texts += [("Alpha ALPHA alpha x", None, None, 0)] * 40 + [(None, "en", "silent", 0), ("12 34", None, "numbers", 0)]
    texts += [("rare words", "de", "a", 0), ("others", "de", "b", 0), ("beta " * 50_000, "en", "s1", 0)]
    return spark.createDataFrame(texts, "text string, lang string, source string, n long")


def test_all_documents_equal_sql(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    assert rows(source_divergence(spark, sf_dir)) == sorted(by_sql(documents.toPandas()))


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_odd_rows_equal_sql_even_where_digests_collide(odd_documents, digest_bits):
    expected = sorted(by_sql(odd_documents.toPandas()))
    assert ("de", "a", "pair", "b", 0, 1) in expected and ("", "", "pair", "numbers") in {r[:4] for r in expected}
    assert rows(divergence(odd_documents, digest_bits=digest_bits)) == expected


def test_empty_table(odd_documents):
    assert divergence(odd_documents.limit(0)).collect() == []
