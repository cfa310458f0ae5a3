-- Commits no live ref reaches.
WITH RECURSIVE ev AS (SELECT DISTINCT ON (event_id) * FROM ref_updates ORDER BY event_id, received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_at DESC, event_id DESC) AS rn FROM ev),
live AS (SELECT repo_id, new_commit_id AS head FROM r WHERE rn = 1 AND new_commit_id <> repeat('0', 40)),
c AS (SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, parent_ids, committed_at FROM commits),
reach(repo_id, commit_id) AS (
  SELECT repo_id, head FROM live
  UNION
  SELECT x.repo_id, unnest(c.parent_ids) FROM reach x JOIN c ON c.repo_id = x.repo_id AND c.commit_id = x.commit_id
)
SELECT repo_id, commit_id, committed_at FROM c WHERE (repo_id, commit_id) NOT IN (SELECT (repo_id, commit_id) FROM reach)
