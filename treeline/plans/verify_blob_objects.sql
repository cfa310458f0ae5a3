-- Content-addressed verification of every distinct (repo_id, blob_id).
WITH b AS (SELECT DISTINCT ON (repo_id, blob_id) * FROM blobs)
SELECT repo_id, blob_id, byte_size,
       CASE WHEN content IS NULL THEN NULL ELSE octet_length(encode(content)) END::BIGINT AS computed_size,
       CASE WHEN is_binary OR content IS NULL THEN 'unverified'
            WHEN blob_id = sha1(encode('blob ' || octet_length(encode(content))) || '\x00'::BLOB || encode(content))
                 AND byte_size = octet_length(encode(content)) THEN 'ok'
            ELSE 'corrupt' END AS status
FROM b
