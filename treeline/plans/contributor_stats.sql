-- Per repository and author identity, over non-merge commits.
WITH c AS (
  SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, parent_ids, author_email, author_name, committed_at FROM commits
), nm AS (
  SELECT repo_id, commit_id, committed_at,
         CASE WHEN coalesce(lower(regexp_replace(author_email, '^\s+|\s+$', '', 'g')), '') = ''
              THEN 'name:' || lower(regexp_replace(author_name, '^\s+|\s+$', '', 'g'))
              ELSE lower(regexp_replace(author_email, '^\s+|\s+$', '', 'g')) END AS identity
  FROM c WHERE len(parent_ids) <= 1
), fc AS (
  SELECT DISTINCT ON (commit_id, path) commit_id, path, lines_added, lines_deleted FROM file_changes
), pc AS (
  SELECT commit_id, sum(coalesce(lines_added, 0)) AS a, sum(coalesce(lines_deleted, 0)) AS d FROM fc GROUP BY 1
), s AS (
  SELECT repo_id, identity, count(*) AS n_commits, coalesce(sum(a), 0) AS lines_added, coalesce(sum(d), 0) AS lines_deleted,
         min(committed_at) AS first_committed_at, max(committed_at) AS last_committed_at
  FROM nm LEFT JOIN pc USING (commit_id) GROUP BY 1, 2
), f AS (
  SELECT repo_id, identity, count(DISTINCT path) AS files_touched FROM nm JOIN fc USING (commit_id) GROUP BY 1, 2
)
SELECT s.repo_id, s.identity, n_commits::BIGINT AS n_commits, lines_added::BIGINT AS lines_added,
       lines_deleted::BIGINT AS lines_deleted, coalesce(files_touched, 0)::BIGINT AS files_touched,
       first_committed_at, last_committed_at
FROM s LEFT JOIN f USING (repo_id, identity)
