import pytest
from pyspark.sql import DataFrame

from riskloom.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, write_documents


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Edge-case corpus: nulls in every column, empty and very long texts, duplicate ids and rows, and column name collisions."""
    return write_documents(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["small_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_docs(spark, odd_corpus_dir) -> DataFrame:
    return read_table(spark, odd_corpus_dir, "documents")
