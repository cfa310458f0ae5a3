-- Non-merge commits without any file change row.
SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, committed_at, message
FROM commits
WHERE len(parent_ids) <= 1 AND commit_id NOT IN (SELECT commit_id FROM file_changes)
