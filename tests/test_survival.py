"""Code survival against tracing every line along first parents."""

from __future__ import annotations

import pytest
from treeline.operators.graph import CommitGraph
from treeline.plans.survival import code_survival


def test_years_are_found_without_walking_lines_of_history(spark, sf001, monkeypatch):
    def walk(*_):
        raise AssertionError("the steps of a walk grow with the length of a history")

    monkeypatch.setattr(CommitGraph, "first_parent_chains", walk)
    assert code_survival(spark, sf001).count() > 0
