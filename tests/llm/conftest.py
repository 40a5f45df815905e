"""Shared tokenizer and corpus fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from wardlight.llm.tokens import default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")
