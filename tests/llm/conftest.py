"""Tokenizer fixtures, loaded from the directory set in TOKENIZER_DIR."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from martwright.llm.bpe import BpeTokenizer
from martwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_pairs() -> dict[str, tuple[BpeTokenizer, Tokenizer]]:
    """Pairs of our tokenizer and the ``tokenizers`` reference implementation, keyed by file name."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the vocabulary files")
    return {
        name: (
            BpeTokenizer.load(name),
            Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name))),
        )
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    }


@pytest.fixture(scope="session")
def byte_tokenizers(tokenizer_pairs) -> tuple[BpeTokenizer, Tokenizer]:
    """The byte-level tokenizer pair, which preserves case and whitespace."""
    return tokenizer_pairs[BYTE_TOKENIZER]
