-- Ten most changed paths per repository among non-merge commits.
WITH m AS (SELECT DISTINCT commit_id FROM commits WHERE len(parent_ids) >= 2),
fc AS (SELECT DISTINCT ON (commit_id, path) * FROM file_changes),
p AS (
  SELECT repo_id, path, count(DISTINCT commit_id) AS n_commits,
         sum(coalesce(lines_added, 0) + coalesce(lines_deleted, 0)) AS lines_changed
  FROM fc WHERE commit_id NOT IN (SELECT commit_id FROM m) GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY n_commits DESC, lines_changed DESC, path) AS rank FROM p
)
SELECT repo_id, rank::INTEGER AS rank, path, n_commits::BIGINT AS n_commits, lines_changed::BIGINT AS lines_changed
FROM r WHERE rank <= 10
