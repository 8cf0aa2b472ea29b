"""Fixture that locates the vocabulary files for tokenization tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of vocabulary files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]
