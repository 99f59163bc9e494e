import pytest

from stallwatch.operators import joins


@pytest.fixture
def salted(monkeypatch):
    """Force joins to salt skewed keys on a small test corpus, as they would at scale."""
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SHARD", 1)
    monkeypatch.setattr(joins, "KEY_SAMPLE_SHARE", 1.0)
