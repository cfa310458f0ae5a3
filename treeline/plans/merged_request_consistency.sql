-- Merge commit checks of merged requests.
WITH c AS (SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, parent_ids, committed_at FROM commits)
SELECT m.mr_id, m.repo_id, c.commit_id IS NOT NULL AS has_commit,
       coalesce(c.commit_id IS NOT NULL AND len(c.parent_ids) = 2 AND c.parent_ids[1] = m.target_commit_id
                AND c.parent_ids[2] = m.source_commit_id, false) AS parents_match,
       coalesce(c.commit_id IS NOT NULL AND m.merged_at IS NOT NULL AND m.merged_at >= c.committed_at, false) AS time_match,
       coalesce(c.commit_id IS NOT NULL AND len(c.parent_ids) = 2 AND c.parent_ids[1] = m.target_commit_id
                AND c.parent_ids[2] = m.source_commit_id AND m.merged_at IS NOT NULL AND m.merged_at >= c.committed_at, false) AS ok
FROM merge_requests m LEFT JOIN c ON c.repo_id = m.repo_id AND c.commit_id = m.merge_commit_id
WHERE m.state = 'merged'
