"""Test suite for ratehouse."""

import pytest

pytest.register_assert_rewrite("tests.support")
