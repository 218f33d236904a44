"""The corpus tests share the session of the other tests."""

import os

import pytest


@pytest.fixture()
def tokenizers() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
