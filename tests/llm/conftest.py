import pytest

from tallyworks.llm.bpe import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
