import pytest

from castmart.llm import frames


@pytest.fixture(params=["small tables", "huge tables"])
def any_table_size(request, monkeypatch) -> None:
    """Run a test twice: with the default threshold, then treating every table as too large to broadcast."""
    if request.param == "huge tables":
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
