"""Fixtures that load the sample corpus as lists of dicts."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample):
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_pages(larger_sample):
    return pq.read_table(f"{larger_sample}/pages.parquet").to_pylist()
