import os

import pytest

from homelake.llm.queries import read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(make_corpus(spark, []))


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    """The collected rows of the realistic corpus."""
    return read_documents(spark, data_dir).collect()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder of the tokenizer files."
    )
