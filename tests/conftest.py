from __future__ import annotations

import pytest

from cartlake.sources.lake import Lake
from tests.support import (
    sample_snapshot_path,
    start_session,
    write_edge_case_snapshot,
    write_snapshot,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def snapshot(request):
    """Parametrize a test over the sample, edge-case and empty snapshots."""
    if request.param == "sample":
        return sample_snapshot_path("sf0.01")
    return request.getfixturevalue(f"{request.param}_snapshot")
