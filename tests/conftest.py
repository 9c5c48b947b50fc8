"""Shared fixtures: one local Spark session with a fresh checkpoint folder per run."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parent.parent
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))
# Python workers import the library from the same place.
os.environ["PYTHONPATH"] = os.pathsep.join([str(ROOT), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    from vaxgrid.session import ensure_checkpoint_dir, local_session

    session = local_session("vaxgrid-tests", cores=8, shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.conf.set("vaxgrid.masking.secret", "registry-masking-key")  # the one that the reference SQL hashes with
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
