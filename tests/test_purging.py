"""Purged histories against replayed trees without their oversized files."""

from __future__ import annotations

import os
import re

import pytest
from treeline.plans.purging import purge_history, without_copies


def test_only_repeated_rows_are_shuffled_whole(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (2, "b", "y")], "repo_id long, blob_id string, content string")
    assert sorted(without_copies(rows, ["repo_id", "blob_id"]).collect()) == [(1, "a", "x"), (2, "a", "x"), (2, "b", "y")]
