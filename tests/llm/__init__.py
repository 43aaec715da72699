"""Tests for the corpus operators. All generated texts, addresses and numbers are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpus")
