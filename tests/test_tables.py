"""Tests for table storage and key-based updates."""

import pytest
from skyledger.sources.workspace import new_work_dir

SCHEMA = "id int, value string"
INITIAL_ROWS = [(1, "a"), (2, "b"), (11, "c")]


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_dir(spark, "x")
    second = new_work_dir(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))
