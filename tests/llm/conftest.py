import pytest
from tokenizers import Tokenizer

from lotwise.llm.queries import TOKENIZER
from lotwise.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.read(TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text to reference token IDs using ``tokenizers``."""
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
