"""Library test suite. All generated customers, orders and refunds are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
