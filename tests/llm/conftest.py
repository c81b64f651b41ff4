from pathlib import Path

import pytest
from tokenizers import Tokenizer

from wiredesk.llm.queries import BYTE_BPE_VOCABULARY
from wiredesk.llm.token_ids import get_vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return get_vocabulary_path(BYTE_BPE_VOCABULARY)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a reference encoder that maps a whole text to token IDs using `tokenizers`."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_dir(datasets: Path) -> str:
    return str(datasets / "sf0.01")
