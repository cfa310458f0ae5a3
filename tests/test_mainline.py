"""Ancestry comparisons give what a plain walk over made-up histories gives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from treeline.operators.mainline import MainLine

LINE = 300


def made_up_histories() -> dict[tuple[int, str], list[str]]:
    """Two tangled histories with merges and lost parents, and a long straight one."""
    draw = random.Random(5)
    parents = {}
    for repo in (1, 2):
        for i in range(60):
            earlier = range(max(0, i - 6), i)
            chosen = draw.sample(earlier, min(len(earlier), 2 if draw.random() < 0.3 else 1))
            parents[repo, f"c{i:03}"] = [f"c{p:03}" for p in chosen] if draw.random() > 0.05 else [f"lost{i}"]
    for i in range(LINE):
        parents[3, f"c{i:03}"] = [f"c{i - 1:03}"] if i else []
    return parents


PARENTS = made_up_histories()


def reached(repo: int, commit: str) -> set[str]:
    found, todo = set(), [commit]
    while todo:
        c = todo.pop()
        if c not in found:
            found.add(c)
            todo += PARENTS.get((repo, c), [])
    return found


@pytest.fixture(scope="module")
def compared(spark):
    draw = random.Random(6)
    pairs = [(n, 1 + n % 2, f"c{draw.randrange(60):03}", f"c{draw.randrange(60):03}") for n in range(60)]
    pairs += [(100 + i, 3, f"c{i:03}", f"c{i - 150:03}") for i in range(200, LINE)]
    commits = spark.createDataFrame([(*k, v) for k, v in PARENTS.items()], "repo_id long, commit_id string, parent_ids array<string>")
    # The second history has no default branch.
    heads = spark.createDataFrame([(1, "c059"), (3, f"c{LINE - 1:03}")], "repo_id long, commit_id string")
    frame = spark.createDataFrame(pairs, "n long, repo_id long, first_id string, second_id string")
    return MainLine(commits, heads), frame, pairs


def test_differences(compared):
    line, frame, pairs = compared
    want = {n: (len(reached(r, a) - reached(r, b)), len(reached(r, b) - reached(r, a))) for n, r, a, b in pairs}
    assert {x["n"]: (x["first_only"], x["second_only"]) for x in line.count_differences(frame, ["n"]).collect()} == want


def test_commits_only_in_first(compared):
    line, frame, pairs = compared
    want = sorted((n, c) for n, r, a, b in pairs for c in reached(r, a) - reached(r, b))
    assert sorted((x["n"], x["commit_id"]) for x in line.only_in_first(frame, ["n"]).collect()) == want


def test_best_common_ancestors(compared):
    line, frame, pairs = compared
    want = []
    for n, r, a, b in pairs:
        common = reached(r, a) & reached(r, b)
        want += [(n, c) for c in common - {p for c in common for p in PARENTS.get((r, c), [])}]
    assert sorted((x["n"], x["commit_id"]) for x in line.best_common(frame, ["n"]).collect()) == sorted(want)


def test_whole_ancestries(compared):
    line, frame, pairs = compared
    want = sorted((n, c) for n, r, a, _ in pairs for c in reached(r, a))
    got = line.ancestries(frame.select("n", "repo_id", F.col("first_id").alias("commit_id")), ["n"]).collect()
    assert sorted((x["n"], x["commit_id"]) for x in got) == want


def test_commits_on_the_default_branch_are_not_walked(compared):
    line, frame, _ = compared
    tops, beside = line.compare(frame.filter("repo_id = 3"), ["n"])
    assert (tops.count(), beside.count()) == (LINE - 200, 0)


def test_the_longest_line_is_found_without_heads(spark, compared):
    _, frame, pairs = compared
    commits = spark.createDataFrame([(*k, v) for k, v in PARENTS.items()], "repo_id long, commit_id string, parent_ids array<string>")
    line = MainLine(commits)
    tops, beside = line.compare(frame.filter("repo_id = 3"), ["n"])
    assert (tops.count(), beside.count()) == (LINE - 200, 0)
    want = {n: (len(reached(r, a) - reached(r, b)), len(reached(r, b) - reached(r, a))) for n, r, a, b in pairs}
    assert {x["n"]: (x["first_only"], x["second_only"]) for x in line.count_differences(frame, ["n"]).collect()} == want

    def length(repo: int, commit: str) -> int:
        n = 0
        while commit:
            n, commit = n + 1, next(iter(PARENTS.get((repo, commit), [])), None)
        return n

    on_line = {x["repo_id"]: x["count"] for x in line.entries.filter("on_line").groupBy("repo_id").count().collect()}
    assert on_line == {repo: max(length(*k) for k in PARENTS if k[0] == repo) for repo in (1, 2, 3)}
