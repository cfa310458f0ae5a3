"""Longest ancestry chains of made-up histories against plain Python."""

from __future__ import annotations

import random

from treeline.operators import longest_paths
from treeline.operators.longest_paths import longest_chains


def _expected(history):
    """Length of each commit's longest chain; parents come before children in ``history``."""
    length = {}
    for commit, parents in history.items():
        length[commit] = 1 + max((length[p] for p in parents if p in length), default=0)
    return length


def _found(spark, history):
    commits = spark.createDataFrame(list(history.items()), "commit_id string, parent_ids array<string>")
    return {r.commit_id: r.length for r in longest_chains(commits).collect()}


def _merges_in_a_row(n, side, back=1):
    """A line with ``n`` merges of side branches of ``side`` commits that start ``back`` merges earlier."""
    history, line = {"m0": []}, ["m0"]
    for i in range(1, n + 1):
        tip = line[max(0, i - back)]
        for k in range(side):
            history[f"s{i}.{k}"] = [tip]
            tip = f"s{i}.{k}"
        history[f"c{i}"] = [line[-1]]
        history[f"m{i}"] = [f"c{i}", tip]
        line.append(f"m{i}")
    return history


def test_random_histories(spark):
    rng = random.Random(5)
    history = {}
    for part in range(12):
        ids = [f"{part}.{i}" for i in range(40)]
        for i, commit in enumerate(ids):
            near = ids[max(0, i - rng.choice([2, 5, 40])) : i]
            parents = rng.sample(near, min(len(near), rng.choice([0, 1, 1, 1, 2, 2, 3])))
            # Unknown and repeated parents don't count.
            history[commit] = parents + rng.choice([[], [], ["unknown"], parents[:1]])
    assert _found(spark, history) == _expected(history)


def test_histories_without_merges_or_without_single_parents(spark):
    assert _found(spark, {}) == {}
    for history in ({"a": [], "b": []}, {"a": [], "b": ["a"]}, {"a": [], "b": [], "c": ["a", "b"]}):
        assert _found(spark, history) == _expected(history)


def test_repositories_are_histories_of_their_own(spark):
    rows = [(1, "a", []), (1, "b", ["a"]), (1, "c", ["b"]), (2, "b", ["a"]), (2, "c", ["b"])]
    commits = spark.createDataFrame(rows, "repo_id long, commit_id string, parent_ids array<string>")
    found = {tuple(r) for r in longest_chains(commits, scope=["repo_id"]).collect()}
    assert found == {(1, "a", 1), (1, "b", 2), (1, "c", 3), (2, "b", 1), (2, "c", 2)}


def test_steps_do_not_grow_with_the_number_of_merges(spark, monkeypatch):
    steps = []
    write = longest_paths.materialize
    monkeypatch.setattr(longest_paths, "materialize", lambda df: steps.append(1) or write(df))
    for side, back in ((3, 1), (1, 4)):
        counts = []
        for n in (8, 64):
            history = _merges_in_a_row(n, side, back)
            steps.clear()
            assert _found(spark, history) == _expected(history)
            counts.append(len(steps))
        # Eight times the merges: three more doublings of each kind.
        assert counts[1] <= counts[0] + 12
