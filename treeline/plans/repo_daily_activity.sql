-- Per repository and day: commits, merges, authors, lines of non-merge commits.
WITH c AS (
  SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, parent_ids, author_email, author_name, committed_at FROM commits
), fc AS (
  SELECT DISTINCT ON (commit_id, path) commit_id, path, lines_added, lines_deleted FROM file_changes
), pc AS (
  SELECT commit_id, sum(coalesce(lines_added, 0)) AS a, sum(coalesce(lines_deleted, 0)) AS d FROM fc GROUP BY 1
)
SELECT repo_id, CAST(committed_at AS DATE) AS day, count(*)::BIGINT AS n_commits,
       count(*) FILTER (WHERE len(parent_ids) >= 2)::BIGINT AS n_merges,
       count(DISTINCT CASE WHEN coalesce(lower(regexp_replace(author_email, '^\s+|\s+$', '', 'g')), '') = ''
              THEN 'name:' || lower(regexp_replace(author_name, '^\s+|\s+$', '', 'g'))
              ELSE lower(regexp_replace(author_email, '^\s+|\s+$', '', 'g')) END)::BIGINT AS n_authors,
       coalesce(sum(a) FILTER (WHERE len(parent_ids) <= 1), 0)::BIGINT AS lines_added,
       coalesce(sum(d) FILTER (WHERE len(parent_ids) <= 1), 0)::BIGINT AS lines_deleted
FROM c LEFT JOIN pc USING (commit_id)
GROUP BY 1, 2
