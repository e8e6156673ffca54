import os

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def tables():
    """Return the path to the smallest snapshot, which includes the documents, pages and benchmark."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_DOCS).repartition(3))


@pytest.fixture
def no_docs(spark):
    return with_clashing_columns(documents(spark, []))
