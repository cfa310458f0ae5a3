"""Case and Unicode collisions agree with Python's NFC normalization and full case folding."""

from __future__ import annotations

import os
import unicodedata

from treeline.plans.trees import path_case_collisions, ref_head_trees


def test_path_case_collisions_match_python_folding(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    groups = {}
    for r in ref_head_trees(spark, root).filter("ref_name LIKE 'refs/heads/%'").select("repo_id", "ref_name", "path").collect():
        key = (r.repo_id, r.ref_name, unicodedata.normalize("NFC", r.path).casefold())
        groups.setdefault(key, set()).add(r.path)
    want = {(*k, tuple(sorted(v, key=lambda p: p.encode()))) for k, v in groups.items() if len(v) >= 2}
    got = {(r.repo_id, r.ref_name, r.folded_path, tuple(r.paths)) for r in path_case_collisions(spark, root).collect()}
    assert got == want


def test_folding_expression_matches_python(spark):
    from pyspark.sql import functions as F

    from treeline.plans.trees import nfc_casefold

    # Made-up paths: case variants, a decomposed accent, sharp s and a Greek final sigma.
    paths = ["README.md", "readme.MD", "Cafe\u0301/x", "Caf\u00e9/X", "Stra\u00dfe.txt", "STRASSE.txt", "\u03a3\u03bf\u03c6\u03af\u03b1\u03c2", "", None]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r.f for r in df.select(nfc_casefold(F.col("path")).alias("f")).collect()]
    assert got == [None if p is None else unicodedata.normalize("NFC", p).casefold() for p in paths]
