from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from roastledger.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary_file(request) -> str:
    return request.param


@pytest.fixture(scope="session")
def vocabulary(vocabulary_file) -> Vocabulary:
    return Vocabulary.load(vocabulary_file)


@pytest.fixture(scope="session")
def library(vocabulary_file) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], vocabulary_file)))
