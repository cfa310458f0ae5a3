-- Blobs stored by two or more repositories and the bytes single storage would save.
SELECT blob_id, count(DISTINCT repo_id)::BIGINT AS n_repos, max(byte_size)::BIGINT AS byte_size,
       ((count(DISTINCT repo_id) - 1) * max(byte_size))::BIGINT AS saved_bytes
FROM blobs GROUP BY blob_id HAVING count(DISTINCT repo_id) >= 2
