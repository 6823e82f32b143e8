"""Shared corpus fixtures for the LLM tests."""

import pytest

from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import LARGE_SCALE_CONF, session_settings
from tillroll.llm.corpus import read_corpus_table


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield
