import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cityflow.llm.scratch import scratch_tables
from cityflow.llm.tokenizer import DEFAULT_FILE


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def stage(spark):
    with scratch_tables(spark) as materialise:
        yield materialise
