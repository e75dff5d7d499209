import pytest

from tests.support import read_rows


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """The (`doc_id`, `text`) pairs of the `documents` table in the medium dataset."""
    return [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
