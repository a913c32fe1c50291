import pytest

from loanloom.llm import staging


@pytest.fixture
def nothing_is_small(monkeypatch, small_keys_are_hot):
    """Disable broadcasts so that small tables exercise the shuffle and salted joins used for large ones."""
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
