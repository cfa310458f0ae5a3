-- Sign-off trailers of non-merge commits.
WITH c AS (
  SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, parent_ids, author_email, message FROM commits
), nm AS (SELECT * FROM c WHERE len(parent_ids) <= 1),
l AS (
  SELECT repo_id, commit_id, unnest(string_split(message, chr(10))) AS line FROM nm WHERE message IS NOT NULL
), s AS (
  SELECT repo_id, commit_id,
         lower(regexp_replace(regexp_extract(line, '(?s)^Signed-off-by:.*<([^<]*)>\z', 1), '^\s+|\s+$', '', 'g')) AS email
  FROM l WHERE regexp_matches(line, '(?s)^Signed-off-by:.*<([^<]*)>\z')
)
SELECT nm.repo_id, nm.commit_id,
       EXISTS (SELECT 1 FROM s WHERE s.repo_id = nm.repo_id AND s.commit_id = nm.commit_id) AS signed_off,
       coalesce(lower(regexp_replace(nm.author_email, '^\s+|\s+$', '', 'g')), '') <> ''
       AND EXISTS (SELECT 1 FROM s WHERE s.repo_id = nm.repo_id AND s.commit_id = nm.commit_id
                   AND s.email = lower(regexp_replace(nm.author_email, '^\s+|\s+$', '', 'g'))) AS by_author
FROM nm
