import pytest

from roadbeat.llm.vocabulary import BYTE_BPE_RANKS, read_ranks, tokenizer_file


@pytest.fixture(scope="session")
def tokens():
    """Load the vocabulary of the English tokenizer."""
    return read_ranks(tokenizer_file(BYTE_BPE_RANKS))
