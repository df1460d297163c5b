import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    """1,000 documents in four languages, with duplicates, junk text and benchmark passages."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
