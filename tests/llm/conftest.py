"""Fixtures for edge-case, all-null and empty corpora."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd"),
        clashing=True,
        documents=corpora.EDGE_CASE_DOCUMENTS,
        benchmark=corpora.EDGE_CASE_ITEMS,
        labels=corpora.EDGE_CASE_LABELS,
        pages=corpora.EDGE_CASE_PAGES,
        conversations=corpora.EDGE_CASE_TURNS,
    )


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory) -> str:
    null_tables = dict.fromkeys(corpora.TABLES, [()])
    return corpora.write_corpus(tmp_path_factory.mktemp("nulls"), **null_tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty"))
