"""Hard negatives against a version that scores every pair, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from treeline.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, part int"


def every_pair(rows, anchor):
    """What the operator returns, from all scores of all pairs."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max((len(r[1]) for r in rows), default=0)
    vectors = [[int(np.floor(float(np.float32(x)) * 256)) for x in r[1]] + [0] * (width - len(r[1])) for r in rows]
    out = set()
    for a, va in zip(rows, vectors):
        if not anchor(a[0]):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, vb)), b[0], b[2]) for b, vb in zip(rows, vectors) if b[0] != a[0])
        for p, p_id, _ in [s for s in scored if s[2] == a[2]][:5]:
            fits = [s for s in scored if s[2] != a[2] and -30 * p <= -100 * s[0] <= -90 * p][:10]
            out.update((a[0], p_id, i + 1, n_id, -p, -n) for i, (n, n_id, _) in enumerate(fits))
    return out


def mined(spark, rows, step):
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % step == 0).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


@pytest.mark.parametrize("spread", [0.02, 0.3, 3.0])
def test_same_as_scoring_every_pair(spark, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=8)).tolist(), int(rng.integers(4)), "x", 1) for i in range(3000)]
    assert mined(spark, rows, 50) == every_pair(rows, lambda i: i % 50 == 0)


def test_ties_nulls_and_odd_vectors(spark):
    one = [0.5, -0.25, 1.0]
    rows = [(i, one, i % 3, None, None) for i in range(1500)]
    rows += [(2000, None, 1, "", 0), (2010, one, None, "", 0), (2020, [0.1, None, 0.2], 1, "", 0), (2030, [float("nan"), 1.0, 1.0], 1, "", 0)]
    rows += [(2040, [float("inf"), 0.0, 0.0], 0, "", 0), (2050, [], 0, "", 0), (2060, [0.5], 0, "", 0), (2070, [0.0, 0.0, 0.0], 2, "", 0)]
    rows += [(3000 + i, [0.2, -0.1, 0.3], i % 3, "", 0) for i in range(60)]
    assert mined(spark, rows, 10) == every_pair(rows, lambda i: i % 10 == 0)


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    rows = [(i, [i / 10, 1.0], i % 2, "", 0) for i in range(40)]
    assert mined(spark, rows + rows, 5) == every_pair(rows, lambda i: i % 5 == 0)
    assert mined(spark, [], 5) == set()
