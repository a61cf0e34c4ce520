import pytest

from cardsift.llm.queries import TOKENIZER
from cardsift.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_path(TOKENIZER)
