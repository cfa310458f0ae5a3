-- Epoch, future and before-parent clock anomalies.
WITH c AS (SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, parent_ids, authored_at, committed_at FROM commits),
l AS (SELECT repo_id, commit_id, committed_at, unnest(parent_ids) AS parent_id FROM c),
bp AS (
  SELECT l.repo_id, l.commit_id, 'before_parent' AS anomaly, any_value(l.committed_at) AS value, max(p.committed_at) AS reference_at
  FROM l JOIN c p ON p.repo_id = l.repo_id AND p.commit_id = l.parent_id
  WHERE l.committed_at < p.committed_at GROUP BY 1, 2
)
SELECT repo_id, commit_id, 'epoch' AS anomaly, authored_at AS value, NULL::TIMESTAMP AS reference_at
FROM c WHERE authored_at < TIMESTAMP '1971-01-01 00:00:00'
UNION ALL
SELECT repo_id, commit_id, 'future',
       CASE WHEN committed_at > TIMESTAMP '2026-12-01 00:00:00' THEN committed_at ELSE authored_at END, NULL::TIMESTAMP
FROM c WHERE authored_at > TIMESTAMP '2026-12-01 00:00:00' OR committed_at > TIMESTAMP '2026-12-01 00:00:00'
UNION ALL
SELECT * FROM bp
