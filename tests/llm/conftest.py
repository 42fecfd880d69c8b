"""Fixtures providing the sample, edge-case and empty corpus directories."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, write_documents


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_documents(
        make_documents_df(spark, EDGE_CASE_TEXTS), tmp_path_factory.mktemp("odd-corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_documents(
        make_documents_df(spark, {}), tmp_path_factory.mktemp("empty-corpus")
    )


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
