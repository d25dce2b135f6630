"""Fixtures for edge-case documents, an empty corpus and the input dataset."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd(spark):
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def empty(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def tables(pytestconfig):
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("tables"))


@pytest.fixture(scope="session")
def delivered(tables):
    """Return the input documents keyed by id, merged with their labels where present."""
    docs_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }
    for labels in pq.read_table(f"{tables}/labels.parquet").to_pylist():
        docs_by_id[labels["doc_id"]] |= labels
    return docs_by_id
