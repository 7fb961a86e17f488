"""Test suite for the library. TEST_DATA_DIR points to the folder containing the sample exports."""

import pytest

pytest.register_assert_rewrite("tests.support")
