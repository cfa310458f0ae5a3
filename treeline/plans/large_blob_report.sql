-- Blobs of at least 1 MiB with their first introduction into the repository.
WITH l AS (SELECT repo_id, blob_id, max(byte_size) AS byte_size FROM blobs WHERE byte_size >= 1048576 GROUP BY 1, 2),
c AS (SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, committed_at FROM commits),
fc AS (SELECT DISTINCT ON (commit_id, path) commit_id, path, new_blob_id FROM file_changes),
i AS (
  SELECT l.repo_id, l.blob_id, fc.commit_id, fc.path, c.committed_at
  FROM l JOIN fc ON fc.new_blob_id = l.blob_id JOIN c ON c.repo_id = l.repo_id AND c.commit_id = fc.commit_id
), f AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id, blob_id ORDER BY committed_at, commit_id, path) AS rn,
         count(DISTINCT path) OVER (PARTITION BY repo_id, blob_id) AS n_paths
  FROM i
)
SELECT l.repo_id, l.blob_id, l.byte_size::BIGINT AS byte_size, f.commit_id AS first_commit_id, f.path AS first_path,
       f.committed_at AS first_committed_at, coalesce(f.n_paths, 0)::BIGINT AS n_paths
FROM l LEFT JOIN f ON f.repo_id = l.repo_id AND f.blob_id = l.blob_id AND f.rn = 1
