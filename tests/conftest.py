"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from complaintlake.session import create_session

    session = create_session("local[4]", app_name="complaintlake-tests", shuffle_partitions=4, driver_memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
