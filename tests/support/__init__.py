"""Test helpers: test data builders, naive reference implementations and row comparison assertions."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
