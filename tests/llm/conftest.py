import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty, blank, very long, multilingual and repeated texts, made up for the tests."""
    return [None, "", " \n\t ", "one", "One two  two\nthree four it's", "Ünïcode ΣΊΣΥΦΟΣ 漢字 \U0001f600 é", "word " * 30_000, "one", "a\n\n b \x1c c\r\n"]
