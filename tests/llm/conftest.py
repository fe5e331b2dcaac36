import os
from pathlib import Path

import pytest

from tests.llm.corpora import Document, make_edge_case_documents


@pytest.fixture(scope="session")
def odd() -> list[Document]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
