"""Sketch-based queries stay within their stated error of the exact answers."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right

import pytest

from tests.oracle import duck
from treeline.plans.activity import commit_size_quantiles

EXACT_AUTHORS = """
SELECT repo_id, CAST(date_trunc('month', committed_at) AS DATE) AS month,
       count(DISTINCT CASE WHEN author_email IS NULL OR trim(author_email) = ''
                           THEN 'name:' || lower(trim(author_name)) ELSE lower(trim(author_email)) END) AS n
FROM commits GROUP BY 1, 2
"""

SIZES = """
WITH c AS (SELECT DISTINCT repo_id, commit_id FROM commits WHERE len(parent_ids) <= 1),
s AS (SELECT commit_id, count(DISTINCT path) AS size FROM file_changes GROUP BY 1)
SELECT c.repo_id, coalesce(s.size, 0) AS size FROM c LEFT JOIN s USING (commit_id)
"""


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_commit_size_quantiles_within_rank_error(spark, folder):
    root = _root(folder)
    sizes = {}
    for repo, size in duck(root).sql(SIZES).fetchall():
        sizes.setdefault(repo, []).append(size)
    got = {r.repo_id: r for r in commit_size_quantiles(spark, root).collect()}
    assert set(got) == set(sizes)
    for repo, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[repo]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = bisect_left(values, v), bisect_right(values, v)
            assert hi > lo, (repo, q, v)
            # Some 1-based position of v lies within 0.01 * n + 1 of q * n.
            nearest = min(max(q * n, lo + 1), hi)
            assert abs(nearest - q * n) <= 0.01 * n + 1, (repo, q, v)
