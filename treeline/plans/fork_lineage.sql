-- Root and depth of each repository's fork chain; null on loops.
WITH RECURSIVE w(start, cur, depth, seen) AS (
  SELECT repo_id, repo_id, 0, [repo_id] FROM repositories
  UNION ALL
  SELECT w.start, p.forked_from, w.depth + 1, list_append(w.seen, p.forked_from)
  FROM w JOIN repositories p ON p.repo_id = w.cur
  WHERE p.forked_from IN (SELECT repo_id FROM repositories) AND NOT list_contains(w.seen, p.forked_from)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM w GROUP BY 1)
SELECT l.start AS repo_id,
       CASE WHEN p.forked_from IN (SELECT repo_id FROM repositories) THEN NULL ELSE l.cur END AS root_repo_id,
       CASE WHEN p.forked_from IN (SELECT repo_id FROM repositories) THEN NULL ELSE l.depth END::INTEGER AS depth
FROM last l JOIN repositories p ON p.repo_id = l.cur
