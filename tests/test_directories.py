"""Directory ids against an independent calculation, and against ids that are widely known."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pytest

from treeline.operators.directories import directory_ids
from treeline.plans.trees import default_head_trees, directory_objects
from treeline.sources.tables import Tables


def expected_ids(files):
    """All directories of {path: (blob_id, mode)} as {directory: (id, number of entries)}, by recursion."""
    out = {}

    def visit(directory, members):
        here, below = [], defaultdict(dict)
        for path, value in members.items():
            first, _, rest = path.partition("/")
            if rest:
                below[first][rest] = value
            else:
                here.append((first.encode(), first.encode(), value[1], value[0]))
        for name, inner in below.items():
            object_id = visit(f"{directory}/{name}".lstrip("/"), inner)
            here.append((name.encode() + b"/", name.encode(), "40000", object_id))
        object_id = None
        if all(mode is not None and oid is not None for _, _, mode, oid in here):
            body = b"".join(mode.encode() + b" " + name + b"\0" + bytes.fromhex(oid) for _, name, mode, oid in sorted(here))
            object_id = hashlib.sha1(b"tree %d\0" % len(body) + body).hexdigest()
        out[directory] = (object_id, len(here))
        return object_id

    visit("", files)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directory_ids_of_default_heads(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    files = defaultdict(dict)
    for r in default_head_trees(Tables(spark, root)).collect():
        files[r["repo_id"]][r["path"]] = (r["blob_id"], r["mode"])
    want = {(repo, d): v for repo, tree in files.items() for d, v in expected_ids(tree).items()}
    rows = directory_objects(spark, root).collect()
    assert len(rows) == len(want) > 0
    assert {(r["repo_id"], r["directory"]): (r["tree_id"], r["n_entries"]) for r in rows} == want


def test_order_of_names_and_missing_ids(spark):
    blob = "e69de29bb2d1d6434b8b29ae775ad8c2e48c5391"
    made_up = {"a.b": (blob, "100644"), "a/x": (blob, "100644"), "a0": (blob, "100755"), "é/ü/z": (blob, "100644"), "n/o": (None, "100644")}
    df = spark.createDataFrame([(1, p, b, m) for p, (b, m) in made_up.items()], "tree long, path string, blob_id string, mode string")
    got = {r["directory"]: (r["tree_id"], r["n_entries"]) for r in directory_ids(df, ["tree"]).collect()}
    assert got == expected_ids(made_up)
    assert got[""][0] is None and got["n"][0] is None and got["a"][0] is not None
