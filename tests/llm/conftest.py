import pytest

from viewlake.llm import blocks


@pytest.fixture
def fan_out(request, monkeypatch) -> None:
    """Override the record shuffle fan-out. A low value forces small inputs through a multi-hop shuffle."""
    monkeypatch.setattr(blocks, "FAN_OUT", request.param)
