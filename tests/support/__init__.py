"""Helpers for building test data and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
