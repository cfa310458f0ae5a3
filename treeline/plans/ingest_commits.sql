-- Valid, de-duplicated commit rows with their parent count.
WITH v AS (
  SELECT * FROM commits
  WHERE regexp_full_match(commit_id, '[0-9a-f]{40}')
    AND len(list_filter(parent_ids, lambda p: NOT regexp_full_match(p, '[0-9a-f]{40}'))) = 0
    AND len(list_distinct(parent_ids)) = len(parent_ids)
    AND NOT list_contains(parent_ids, commit_id)
    AND committed_at IS NOT NULL
)
SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, parent_ids, len(parent_ids)::INTEGER AS n_parents,
       author_name, author_email, authored_at, author_tz_offset, committer_name, committer_email, committed_at, message
FROM v
