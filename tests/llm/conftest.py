"""Fixture that runs a test under both broadcast (small data) and shuffle (large data) plans."""

import pytest

from tests.support import LARGE_DATA_CONF, session_settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(spark, request):
    with session_settings(
        spark, LARGE_DATA_CONF if request.param == "shuffled" else {}
    ):
        yield
