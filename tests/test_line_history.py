"""Origins of lines against tracing them one by one through a replayed history."""

from __future__ import annotations

import pytest
from treeline.operators.line_history import LineHistory


def test_stretches_go_by_numbers_of_versions(spark):
    commits = spark.createDataFrame([("c0", []), ("c1", ["c0"])], "commit_id string, parent_ids array<string>")
    changes = spark.createDataFrame(
        [("c0", "f", None, "A", "old", "100644"), ("c1", "f", None, "M", "new", "100644")],
        "commit_id string, path string, old_path string, change_type string, new_blob_id string, new_mode string",
    )
    texts = spark.createDataFrame([("old", "a\nb\n"), ("new", "a\nx\nb\n"), ("new", "a\nx\nb\n")], "blob_id string, content string")
    history = LineHistory(commits, changes, texts)
    assert {kind for _, kind in history.origins.dtypes} == {"bigint"}
    rows = history.introduced_by(history.origins).join(history.versions, "version").collect()
    assert sorted((r.commit_id, r.start, r.n, r.origin_id) for r in rows) == [("c0", 0, 2, "c0"), ("c1", 0, 1, "c0"), ("c1", 1, 1, "c1"), ("c1", 2, 1, "c0")]


def test_versions_continue_what_their_parents_have(spark):
    commits = spark.createDataFrame([("c0", []), ("c1", ["c0"]), ("c2", ["c0"]), ("c3", ["c1", "c2"])], "commit_id string, parent_ids array<string>")
    changes = [
        ("c0", "f", None, "A", "t0", "100644"), ("c0", "g", None, "A", "t1", "100644"),
        ("c1", "h", "g", "R", "t2", "100644"), ("c1", "f", None, "D", None, None),
        ("c2", "f", None, "M", "t3", "100644"), ("c3", "f", None, "A", "t4", "100644"),
    ]
    # Every change comes twice.
    changes = spark.createDataFrame(changes * 2, "commit_id string, path string, old_path string, change_type string, new_blob_id string, new_mode string")
    texts = spark.createDataFrame([(f"t{i}", "a\n" * (i + 1)) for i in range(5)], "blob_id string, content string")
    rows = LineHistory(commits, changes, texts).previous.collect()
    # The renamed file continues g; the merge finds f only in its second parent.
    assert {(r.blob_id, r.parent_no, r.old_blob_id) for r in rows if r.version is not None} == {("t2", 0, "t1"), ("t3", 0, "t0"), ("t4", 1, "t3")}
    assert sorted(r.old_blob_id for r in rows if r.version is None) == ["t0", "t1"]
