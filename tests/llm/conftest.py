import pytest

from wattledger.operators import keyed


@pytest.fixture
def no_broadcasts(monkeypatch, conf):
    """Force every join onto the fallback path used when its small side is too large to broadcast."""
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEY_BYTES", -1)
    conf({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
