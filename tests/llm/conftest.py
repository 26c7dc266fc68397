import pytest

from bandledger.llm import arrays, corpus, routing


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so small inputs exercise the large-corpus code paths."""
    monkeypatch.setattr(arrays, "SLAB_BYTES", 2000)
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(corpus, "RANGE_BYTES", 8000)
    monkeypatch.setattr(routing, "MOST_FAN_OUT", 2)
