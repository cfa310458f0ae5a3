-- Pairs holding at least 0.05% of all distinct change rows, with their exact counts.
WITH d AS (SELECT DISTINCT ON (commit_id, path) * FROM file_changes)
SELECT repo_id, path, count(*)::BIGINT AS approx_count
FROM d GROUP BY 1, 2
HAVING count(*) >= 0.0005 * (SELECT count(*) FROM d)
