"""File histories, links and workspace states against replayed trees."""

from __future__ import annotations

import os
import posixpath

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.replay import Replay
from treeline.plans.trees import file_history, link_and_submodule_report


def default_heads(r: Replay) -> dict[int, str]:
    heads = r.heads()
    found = {x["repo_id"]: heads.get((x["repo_id"], f"refs/heads/{x['default_branch']}")) for x in r.rows("repositories")}
    return {repo: head for repo, head in found.items() if head and head != "0" * 40}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_history(spark, folder):
    r = Replay(folder)
    want = set()
    for repo, head in default_heads(r).items():
        line = []
        while head in r.held.get(repo, ()):
            line.append(head)
            head = (r.parents(head) or [None])[0]
        present = set()
        for commit in reversed(line):
            rows = r.changes.get(commit, {}).items()
            present -= {p if c["change_type"] == "D" else c["old_path"] for p, c in rows if c["change_type"] in "DR"}
            present |= {p for p, c in rows if c["change_type"] != "D"}
        for path in present:
            name = path
            for commit in line:
                change = r.changes.get(commit, {}).get(name)
                if change:
                    want.add((repo, path, commit, name, change["change_type"], r.commits[commit]["committed_at"]))
                    if change["change_type"] == "A":
                        break
                    if change["change_type"] == "R":
                        name = change["old_path"]
    got = [tuple(x) for x in file_history(spark, r.root).collect()]
    assert want and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_and_submodule_report(spark, folder):
    r = Replay(folder)
    contents = {}
    for b in sorted(r.rows("blobs"), key=lambda b: b["repo_id"]):
        if not b["is_binary"] and b["content"] is not None:
            contents.setdefault(b["blob_id"], b["content"])
    want = set()
    for repo, head in default_heads(r).items():
        tree = r.tree(head)
        for path, (blob, mode) in tree.items():
            if mode == "160000":
                want.add((repo, path, "submodule", blob, None, None))
            elif mode == "120000":
                target = contents.get(blob)
                target = None if target is None else target.removesuffix("\n")
                end = None if target is None or target.startswith("/") else posixpath.normpath(posixpath.join(posixpath.dirname(path), target))
                end = None if end is None or end.split("/")[0] == ".." else end
                want.add((repo, path, "symlink", target, end, end not in tree))
    got = [tuple(x) for x in link_and_submodule_report(spark, r.root).collect()]
    assert want and len(got) == len(want) and set(got) == want
