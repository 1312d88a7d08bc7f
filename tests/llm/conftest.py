import os
from pathlib import Path

import pytest
import tokenizers

from tallyhouse.llm.bpe import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def vocabulary_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def library_tokenizer(vocabulary_file) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(vocabulary_file))
