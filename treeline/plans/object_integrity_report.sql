-- References to objects without a row.
WITH held AS (SELECT DISTINCT repo_id, commit_id FROM commits)
SELECT DISTINCT * FROM (
  SELECT 'missing_parent' AS "check", c.repo_id, p.parent_id AS object_id, c.commit_id AS referenced_by
  FROM commits c, LATERAL (SELECT unnest(c.parent_ids) AS parent_id) p
  WHERE (c.repo_id, p.parent_id) NOT IN (SELECT (repo_id, commit_id) FROM held)
  UNION ALL
  SELECT 'unknown_commit', repo_id, commit_id, path FROM file_changes
  WHERE commit_id NOT IN (SELECT commit_id FROM commits)
  UNION ALL
  SELECT 'missing_blob', repo_id, b, commit_id FROM (
    SELECT repo_id, commit_id, old_blob_id AS b, old_mode AS m FROM file_changes
    UNION ALL SELECT repo_id, commit_id, new_blob_id, new_mode FROM file_changes
  ) s WHERE b IS NOT NULL AND coalesce(m, '') <> '160000' AND b NOT IN (SELECT blob_id FROM blobs)
  UNION ALL
  SELECT 'unknown_head', repo_id, new_commit_id, ref_name FROM ref_updates
  WHERE new_commit_id <> repeat('0', 40) AND (repo_id, new_commit_id) NOT IN (SELECT (repo_id, commit_id) FROM held)
  UNION ALL
  SELECT 'unknown_head', repo_id, x, CAST(mr_id AS VARCHAR) FROM (
    SELECT repo_id, mr_id, unnest([source_commit_id, target_commit_id]) AS x FROM merge_requests
  ) m WHERE (repo_id, x) NOT IN (SELECT (repo_id, commit_id) FROM held)
)
