"""Validate queries on the sample corpus against reference SQL, labels and held-out texts."""

import html
import re

import duckdb
import pytest

from courtledger.llm import queries
from courtledger.statements import render_sql
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def corpus(samples):
    return str(samples / "sf0.01")


@pytest.mark.parametrize("name", ["benchmark_contamination", "similar_documents"])
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = connection.sql(render_sql(name))
        actual_df = getattr(queries, name)(spark, corpus)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_extracts_article_text_from_each_page(spark, corpus):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.read_corpus_table(spark, corpus, "pages").collect()
    assert_same_rows(
        queries.page_texts(spark, corpus).select("page_id", "text"),
        [(page.page_id, extract_article_text(page.html)) for page in pages],
    )


def test_held_out_scores_exceed_unigram_baseline(spark, corpus):
    held_out = queries.document_scores(spark, corpus).where("held_out").toPandas()
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()
