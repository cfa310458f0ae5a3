-- Longest ancestry chain length of every commit, commits matched by id.
WITH RECURSIVE c AS (SELECT DISTINCT ON (commit_id) commit_id, parent_ids FROM commits),
e AS (SELECT c.commit_id, p.parent_id FROM c, LATERAL (SELECT unnest(c.parent_ids) AS parent_id) p
      WHERE p.parent_id IN (SELECT commit_id FROM c)),
g(commit_id, generation) AS (
  SELECT commit_id, 1 FROM c
  UNION
  SELECT e.commit_id, g.generation + 1 FROM g JOIN e ON e.parent_id = g.commit_id
)
SELECT commit_id, max(generation)::BIGINT AS generation FROM g GROUP BY 1
