-- Stored blobs that no change of a held commit and no staged entry refers to.
WITH refs AS (
  SELECT DISTINCT c.repo_id, b.blob_id
  FROM (SELECT commit_id, unnest([old_blob_id, new_blob_id]) AS blob_id FROM file_changes) b
  JOIN (SELECT DISTINCT repo_id, commit_id FROM commits) c USING (commit_id)
  WHERE b.blob_id IS NOT NULL
  UNION
  SELECT DISTINCT repo_id, blob_id FROM index_entries WHERE blob_id IS NOT NULL
)
SELECT repo_id, blob_id, max(byte_size)::BIGINT AS byte_size
FROM blobs
WHERE (repo_id, blob_id) NOT IN (SELECT (repo_id, blob_id) FROM refs)
GROUP BY 1, 2
