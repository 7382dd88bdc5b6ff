import pytest
import tokenizers

from rillwork.llm.vocabularies import (
    BYTE_PAIR_FILE,
    load_byte_pair_vocabulary,
    load_sentencepiece_vocabulary,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="session")
def byte_pairs():
    return load_byte_pair_vocabulary()


@pytest.fixture(scope="session")
def pieces():
    return load_sentencepiece_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    """Return the reference ``tokenizers`` implementation, which defines the expected token IDs."""
    return tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_PAIR_FILE)))
