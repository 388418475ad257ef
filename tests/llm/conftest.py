import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> str:
    """Path to small synthetic tables of documents, labels and embeddings."""
    return write_corpus(tmp_path_factory.mktemp("corpus"))
