"""Directory histories against splitting replayed trees commit by commit."""

from __future__ import annotations


import pytest
from treeline.operators.forest import CommitFiles
from treeline.plans.splitting import directory_states, split_directories


def test_states_of_directories_take_one_lookup(spark, monkeypatch):
    looked_up = []
    monkeypatch.setattr(CommitFiles, "states", lambda *a, states=CommitFiles.states: looked_up.append(1) or states(*a))
    commits = spark.createDataFrame([("c0", []), ("c1", ["c0"])], "commit_id string, parent_ids array<string>")
    touches = [("c0", "d/x", True, "b0", "100644"), ("c1", "d/x", False, None, None)]
    files = CommitFiles(commits, spark.createDataFrame(touches, "commit_id string, path string, is_set boolean, blob_id string, mode string"))
    got = {(r.commit_id, r.path, r.is_set) for r in directory_states(files).touches.collect()}
    assert (got, len(looked_up)) == ({("c0", "d", True), ("c1", "d", False)}, 1)
