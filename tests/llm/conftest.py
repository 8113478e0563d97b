"""Shared tokenizer and size limit fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tieflow.llm import limits
from tieflow.llm.queries import default_tokenizer_path
from tieflow.plans.limits import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_ROWS

# These limits force a corpus of a few dozen documents to use the plans designed for billions of documents.
LARGE_CORPUS_CONF = {
    BROADCAST_BYTES: 200,
    HOT_KEY_ROWS: 10,
    TASK_ROWS: 12,
    limits.MODEL_BYTES: 0,
    limits.SHARD_LINES: 4,
    limits.PAGE_FINGERPRINTS: 4,
    limits.BLOCK_BYTES: 4_096,
    limits.TILE_SOURCES: 2,
}


@pytest.fixture(params=["small_corpus", "large_corpus"])
def any_corpus_size(request: pytest.FixtureRequest, set_limits: Callable) -> None:
    """Run a test once with the default plans and once with the large-scale plans."""
    set_limits(LARGE_CORPUS_CONF if request.param == "large_corpus" else {})


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """The path to the byte-level BPE vocabulary."""
    return default_tokenizer_path()


@pytest.fixture(scope="session")
def ids_of(tokenizer_path: str) -> Callable[[str | None], list[int]]:
    """A reference encoder that tokenizes a whole text directly with ``tokenizers`` and appends token id 0."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
