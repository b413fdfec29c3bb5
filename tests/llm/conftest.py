import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_document_table


@pytest.fixture(scope="session")
def sample_corpus(sample_books):
    return sample_books


@pytest.fixture
def corpus(tmp_path):
    """Return a function that writes documents to a temporary folder and returns its path."""

    def write_corpus(records):
        pq.write_table(make_document_table(records), tmp_path / "documents.parquet")
        return str(tmp_path)

    return write_corpus
