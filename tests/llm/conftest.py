import os
from pathlib import Path

import pytest

from passagemill.llm.queries import BYTE_MODEL, PIECE_MODEL
from passagemill.llm.tokenizer_files import TokenizerFile


@pytest.fixture(scope="session")
def piece_file():
    return TokenizerFile(
        Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes(), True
    )


@pytest.fixture(scope="session")
def byte_file():
    return TokenizerFile(
        Path(os.environ["TOKENIZER_DIR"], BYTE_MODEL).read_bytes(), False
    )
