import pytest

from tests.support import sample_snapshot_path


@pytest.fixture(scope="session")
def sample():
    return sample_snapshot_path("sf0.01")
