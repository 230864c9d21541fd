"""Shared tokenizer and configuration fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest
import tokenizers

from cabtally.llm.batches import BATCH_BYTES_CONFIG_KEY
from cabtally.llm.bpe import DEFAULT_TOKENIZER_FILE, Tokenizer, read_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return read_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture
def small_batches(settings) -> None:
    """Reduce the batch size sent to Python workers so that small tables produce many batches."""
    settings({BATCH_BYTES_CONFIG_KEY: "500"})
