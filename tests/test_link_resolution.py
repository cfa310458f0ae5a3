"""Symbolic link targets resolve like a file system path walk that may not leave the root."""

from __future__ import annotations

from pyspark.sql import functions as F

from treeline.plans.trees import _resolve_link


def walk(directory: str, target: str):
    parts = []
    for seg in (f"{directory}/{target}" if directory else target).split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            if not parts:
                return None
            parts.pop()
        else:
            parts.append(seg)
    return "/".join(parts)


def test_resolve_link_matches_path_walk(spark):
    # Made-up link directories and targets.
    cases = [
        ("", "a.txt"), ("docs", "../README.md"), ("docs/api", "../../x/y"), ("docs", "../../escape"),
        ("a/b", "./c//d"), ("a", "b/../../.."), ("", ".."), ("lib", ""), ("x", "/abs/path"), ("x/y", "../y/./z"),
    ]
    df = spark.createDataFrame(cases, "directory string, target string")
    got = [r.r for r in df.select(_resolve_link(F.col("directory"), F.col("target")).alias("r")).collect()]
    assert got == [walk(d, t) for d, t in cases]
