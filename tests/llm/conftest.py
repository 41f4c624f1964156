import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rollbook.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the same vocabulary with the `tokenizers` library as a reference implementation."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="session")
def larger_sample(sample_data: str) -> str:
    """Return a sample data directory with enough labels to evaluate a classifier."""
    return str(Path(sample_data).with_name("sf0.1"))
