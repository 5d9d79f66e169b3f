"""Fixtures for tests that measure shuffle volume on synthetic data with automatic broadcast joins disabled."""

import pytest


@pytest.fixture(autouse=True)
def no_table_is_small(configure):
    configure(**{"spark.sql.autoBroadcastJoinThreshold": -1})
