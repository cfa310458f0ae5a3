"""Files of commits from position ranges, against replaying every history commit by commit."""

from __future__ import annotations

import random

import pytest

from treeline.operators import forest
from treeline.operators.forest import CommitFiles, forest_positions


def made_up_history(seed: int, commits: int = 300):
    """Commits with random first parents (some unknown), and what each does to a few paths."""
    rng = random.Random(seed)
    parents, touches = {}, {}
    for i in range(commits):
        # Mostly long lines, with branches off them and a few new roots.
        near = f"c{i - 1}" if rng.random() < 0.8 else f"c{rng.randrange(i)}" if i and rng.random() < 0.9 else rng.choice([None, "gone"])
        parents[f"c{i}"] = [] if i == 0 or near is None else [near, "other"][: rng.randint(1, 2)]
        for path in rng.sample(["a", "b", "d/x", "d/y", "é"], rng.randrange(4)):
            touches[f"c{i}", path] = None if rng.random() < 0.3 else (f"blob{i}", "100644")
    return parents, touches


def replayed(parents, touches):
    trees = {}
    for commit, above in parents.items():
        tree = dict(trees.get(above[0], {})) if above else {}
        for (c, path), value in touches.items():
            if c == commit:
                tree.pop(path, None)
                if value:
                    tree[path] = value
        trees[commit] = tree
    return trees


def frames(spark, parents, touches):
    commits = spark.createDataFrame(list(parents.items()), "commit_id string, parent_ids array<string>")
    rows = [(c, p, v is not None, *(v or (None, None))) for (c, p), v in touches.items()]
    rows += [(c, p, False, None, None) for (c, p), v in touches.items() if v]
    return commits, spark.createDataFrame(rows, "commit_id string, path string, is_set boolean, blob_id string, mode string")


def test_positions_are_ranges_of_descendants(spark):
    parents, _ = made_up_history(1)
    commits, _ = frames(spark, parents, {("c0", "a"): None})
    got = {r.commit_id: r for r in forest_positions(commits).collect()}
    assert set(got) == set(parents)

    def line(c):
        while c in parents:
            yield c
            c = parents[c][0] if parents[c] else None

    for c in parents:
        *_, root = line(c)
        assert (got[c].root_id, got[c].depth) == (root, len(list(line(c))) - 1)
        below = {d for d in parents if c in line(d)}
        assert {d for d in parents if got[d].root_id == root and got[c].first <= got[d].first <= got[c].last} == below
    assert len({(r.root_id, r.first) for r in got.values()}) == len(parents)


def test_files_of_commits_are_those_of_a_replay(spark):
    for seed in (2, 3):
        parents, touches = made_up_history(seed)
        trees = replayed(parents, touches)
        files = CommitFiles(*frames(spark, parents, touches))
        asked = spark.createDataFrame([(c,) for c in [*parents, "gone", None, "c5"]], "commit_id string")
        got = files.trees(asked).collect()
        assert sorted((r.tree_commit_id, r.path, r.blob_id, r.mode) for r in got) == sorted((c, p, *v) for c, tree in trees.items() for p, v in tree.items())
        points = [(c, p, i) for i, (c, p) in enumerate((c, p) for c in [*parents, "gone"] for p in ("a", "d/x", "é", "none"))]
        found = files.states(spark.createDataFrame(points, "c string, p string, n int"), "c", "p", "its_").collect()
        assert {(r.c, r.p, r.n, r.its_blob_id) for r in found} == {
            (c, p, n, trees[c][p][0]) for c, p, n in points if p in trees.get(c, {})
        }
        assert all(r.its_blob_id == f"blob{r.its_set_by[1:]}" for r in found)
        pairs = [(i, *random.Random(i).choices([*parents, "gone", None], k=2)) for i in range(300)]
        changed = files.differences(spark.createDataFrame(pairs, "n int, old_id string, new_id string"), ["n"]).collect()
        tree = lambda c: trees.get(c, {})
        assert sorted((r.n, r.path, r.old and tuple(r.old), r.new and tuple(r.new)) for r in changed) == sorted(
            (n, p, tree(a).get(p), tree(b).get(p)) for n, a, b in pairs for p in {*tree(a), *tree(b)} if tree(a).get(p) != tree(b).get(p)
        )


def test_side_branches_lie_next_to_where_they_began(spark):
    # A long line with a side branch off every tenth commit, named so that half of them sort behind the line.
    parents = {f"m{i:03}": [f"m{i - 1:03}"] if i else [] for i in range(200)}
    parents |= {f"{'az'[i // 10 % 2]}{i:03}": [f"m{i:03}"] for i in range(0, 190, 10)}
    commits = spark.createDataFrame(list(parents.items()), "commit_id string, parent_ids array<string>")
    at = {r.commit_id: r.first for r in forest_positions(commits).collect()}
    assert max(at[c] - at[above[0]] for c, above in parents.items() if above) == 2


@pytest.mark.parametrize("by_time", [True, False])
def test_positions_do_not_depend_on_how_commits_are_dealt(spark, monkeypatch, by_time):
    parents, _ = made_up_history(3)
    rows = [(c, above, n) for n, (c, above) in enumerate(parents.items())]
    commits = spark.createDataFrame(rows, "commit_id string, parent_ids array<string>, committed_at long")
    commits = commits if by_time else commits.drop("committed_at")
    whole = {tuple(r) for r in forest_positions(commits).collect()}
    monkeypatch.setattr(forest, "STRETCH", 40)
    assert {tuple(r) for r in forest_positions(commits).collect()} == whole


def test_a_long_history_takes_few_steps(spark, monkeypatch):
    """A straight line in two stretches is put together at one place, however long it is."""
    written = []
    monkeypatch.setattr(forest, "materialize", lambda df, write=forest.materialize: written.append(1) or write(df))
    monkeypatch.setattr(forest, "STRETCH", 1000)
    rows = [(f"c{i}", [f"c{i - 1}"] if i else [], i) for i in range(2000)]
    got = forest_positions(spark.createDataFrame(rows, "commit_id string, parent_ids array<string>, committed_at long"))
    assert {(r.commit_id, r.root_id, r.depth, r.first, r.last) for r in got.collect()} == {(f"c{i}", "c0", i, i, 1999) for i in range(2000)}
    assert len(written) < 12


def test_rows_that_share_a_commit_each_get_its_whole_tree(spark):
    parents, touches = {"c0": [], "c1": ["c0"]}, {("c0", "a"): ("blob0", "100644"), ("c1", "b"): ("blob1", "100644")}
    heads = spark.createDataFrame([("main", "c1"), ("tag", "c1"), ("old", "c0"), ("lost", "gone")], "ref string, commit_id string")
    got = CommitFiles(*frames(spark, parents, touches)).trees_of(heads).collect()
    both = [("a", "blob0"), ("b", "blob1")]
    assert sorted((r.ref, r.path, r.blob_id) for r in got) == [*(("main", *f) for f in both), ("old", "a", "blob0"), *(("tag", *f) for f in both)]
