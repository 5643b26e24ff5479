import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to a shared dataset with enough documents for training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
