import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from feedgauge.llm.tokens import DEFAULT_VOCABULARY, TOKENIZER_DIR_ENV_VAR, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def ids_of():
    """A reference encoder that gets token IDs directly from ``tokenizers`` and appends the end-of-document ID."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
