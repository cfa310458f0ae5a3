-- Canonical author identities over distinct commits.
WITH c AS (
  SELECT DISTINCT ON (commit_id) commit_id, author_email, author_name, authored_at FROM commits
), i AS (
  SELECT CASE WHEN lower(regexp_replace(author_email, '^\s+|\s+$', '', 'g')) IS NULL
               OR lower(regexp_replace(author_email, '^\s+|\s+$', '', 'g')) = ''
              THEN 'name:' || lower(regexp_replace(author_name, '^\s+|\s+$', '', 'g'))
              ELSE lower(regexp_replace(author_email, '^\s+|\s+$', '', 'g')) END AS identity,
         regexp_replace(author_name, '^\s+|\s+$', '', 'g') AS name, authored_at
  FROM c
), n AS (
  SELECT identity, name, count(*) AS cnt FROM i GROUP BY ALL
), d AS (
  SELECT identity, name AS display_name,
         row_number() OVER (PARTITION BY identity ORDER BY cnt DESC, name ASC) AS rn
  FROM n
)
SELECT i.identity, d.display_name, count(*)::BIGINT AS n_commits,
       min(authored_at) AS first_authored_at, max(authored_at) AS last_authored_at
FROM i JOIN d ON i.identity = d.identity AND d.rn = 1
GROUP BY i.identity, d.display_name
