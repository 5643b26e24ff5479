import os
from pathlib import Path

import pytest
from forecourt.operators import lookup


def pytest_addoption(parser):
    parser.addoption(
        "--full-size",
        action="store_true",
        help="run the tree analyses with all their trees",
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest shared dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_broadcasts(monkeypatch):
    """Lower the broadcast size limit so that every lookup table exceeds it."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 600)
    monkeypatch.setattr(lookup, "ROW_OVERHEAD", 200)
