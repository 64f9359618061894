import pytest

from tripflow.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcasts(set_conf):
    """Disable broadcasts to force the salted shuffle join used for large summary tables."""
    set_conf(BROADCAST_LIMIT_SETTING, 0)
