"""Repositories replayed commit by commit in plain Python, to check jobs that never do that."""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

import pyarrow.parquet as pq


class Replay:
    """All trees and ancestries of one data folder, commits matched by id alone."""

    def __init__(self, folder: str):
        self.root = os.path.join(os.environ["TEST_DATA_DIR"], folder)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.root}/{name}.parquet").to_pylist()

    @cached_property
    def commits(self) -> dict[str, dict]:
        return {r["commit_id"]: r for r in self.rows("commits")}

    @cached_property
    def held(self) -> dict[int, set[str]]:
        """The commits that each repository has."""
        out: dict[int, set[str]] = {}
        for r in self.rows("commits"):
            out.setdefault(r["repo_id"], set()).add(r["commit_id"])
        return out

    @cached_property
    def changes(self) -> dict[str, dict[str, dict]]:
        out: dict[str, dict[str, dict]] = {}
        for r in self.rows("file_changes"):
            out.setdefault(r["commit_id"], {}).setdefault(r["path"], r)
        return out

    def parents(self, commit: str) -> list[str]:
        return self.commits[commit]["parent_ids"] if commit in self.commits else []

    @cached_property
    def trees(self) -> dict[str, dict[str, tuple]]:
        """Path to (blob_id, mode) for every commit."""
        trees: dict[str, dict[str, tuple]] = {}
        for start in self.commits:
            line = [start]
            while line[-1] in self.commits and line[-1] not in trees:
                line.append((self.parents(line[-1]) or [None])[0])
            tree = trees.get(line.pop(), {})
            for commit in reversed(line):
                tree = dict(tree)
                rows = self.changes.get(commit, {})
                for path, r in rows.items():
                    if r["change_type"] in "DR":
                        tree.pop(path if r["change_type"] == "D" else r["old_path"], None)
                for path, r in rows.items():
                    if r["change_type"] in "AMRT":
                        tree[path] = (r["new_blob_id"], r["new_mode"])
                trees[commit] = tree
        return trees

    def tree(self, commit: str | None) -> dict[str, tuple]:
        return self.trees.get(commit, {})

    def ancestry(self, commit: str, within: set[str] | None = None) -> set[str]:
        """A commit and all that it descends from; parents without a row (in ``within``) end a line."""
        seen, todo = {commit}, [commit]
        while todo:
            c = todo.pop()
            if within is None or c in within:
                new = [p for p in self.parents(c) if p not in seen]
                seen.update(new)
                todo += new
        return seen

    def best_common(self, common: set[str], within: set[str] | None = None) -> str | None:
        """Of common ancestors that no other descends from, the latest, then the smallest."""
        inner = {p for c in common if within is None or c in within for p in self.parents(c)}
        times = lambda c: self.commits[c]["committed_at"].timestamp() if c in self.commits and (within is None or c in within) else float("-inf")
        return min(common - inner, key=lambda c: (-times(c), c), default=None)

    @cached_property
    def texts(self) -> dict[str, list[str]]:
        """Lines of every text whose id is right."""
        out = {}
        for r in self.rows("blobs"):
            if not r["is_binary"] and r["content"] is not None:
                body = r["content"].encode()
                if hashlib.sha1(b"blob %d\0" % len(body) + body).hexdigest() == r["blob_id"]:
                    out[r["blob_id"]] = (r["content"].removesuffix("\n") if body else "").split("\n") if body else []
        return out

    def lines(self, commit: str, path: str) -> list[str] | None:
        """Lines of a plain text file in the tree of a commit."""
        blob, mode = self.tree(commit).get(path, (None, None))
        return self.texts.get(blob) if mode in ("100644", "100755") else None

    def heads(self) -> dict[tuple[int, str], str]:
        """Head commit of every ref, 40 zeros for a deleted one."""
        events: dict[int, dict] = {}
        for r in self.rows("ref_updates"):
            kept = events.get(r["event_id"])
            if kept is None or tuple(map(str, _delivery(r))) < tuple(map(str, _delivery(kept))):
                events[r["event_id"]] = r
        last: dict[tuple[int, str], dict] = {}
        for r in events.values():
            key = r["repo_id"], r["ref_name"]
            if key not in last or (r["pushed_at"], r["event_id"]) > (last[key]["pushed_at"], last[key]["event_id"]):
                last[key] = r
        return {k: r["new_commit_id"] for k, r in last.items()}


def _delivery(r: dict) -> tuple:
    return r["received_at"], r["pushed_at"], r["repo_id"], r["ref_name"], r["new_commit_id"], r["old_commit_id"], r["pusher"]
