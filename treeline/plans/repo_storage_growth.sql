-- New blobs and bytes per repository and month, with the running total.
WITH c AS (SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, committed_at FROM commits),
fc AS (SELECT DISTINCT ON (commit_id, path) commit_id, path, new_blob_id, new_mode FROM file_changes),
i AS (
  SELECT c.repo_id, fc.new_blob_id AS blob_id, min(c.committed_at) AS intro_at
  FROM fc JOIN c USING (commit_id)
  WHERE fc.new_blob_id IS NOT NULL AND coalesce(fc.new_mode, '') <> '160000'
  GROUP BY 1, 2
), s AS (SELECT blob_id, max(byte_size) AS byte_size FROM blobs GROUP BY 1),
m AS (
  SELECT repo_id, date_trunc('month', intro_at)::DATE AS month, count(*) AS new_blobs, coalesce(sum(byte_size), 0) AS new_bytes
  FROM i LEFT JOIN s USING (blob_id) GROUP BY 1, 2
)
SELECT repo_id, month, new_blobs::BIGINT AS new_blobs, new_bytes::BIGINT AS new_bytes,
       (sum(new_bytes) OVER (PARTITION BY repo_id ORDER BY month))::BIGINT AS cumulative_bytes
FROM m
