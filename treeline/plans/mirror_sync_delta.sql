-- Upstream commits reachable from its live refs that a fork lacks.
WITH RECURSIVE ev AS (SELECT DISTINCT ON (event_id) * FROM ref_updates ORDER BY event_id, received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_at DESC, event_id DESC) AS rn FROM ev),
f AS (SELECT a.repo_id AS fork_repo_id, a.forked_from AS upstream_repo_id FROM repositories a JOIN repositories b ON b.repo_id = a.forked_from),
live AS (SELECT repo_id, new_commit_id AS head FROM r WHERE rn = 1 AND new_commit_id <> repeat('0', 40)
         AND repo_id IN (SELECT upstream_repo_id FROM f)),
c AS (SELECT DISTINCT repo_id, commit_id, parent_ids FROM commits),
reach(repo_id, commit_id) AS (
  SELECT repo_id, head FROM live
  UNION
  SELECT x.repo_id, unnest(c.parent_ids) FROM reach x JOIN c ON c.repo_id = x.repo_id AND c.commit_id = x.commit_id
)
SELECT f.fork_repo_id, f.upstream_repo_id, reach.commit_id
FROM f JOIN reach ON reach.repo_id = f.upstream_repo_id
WHERE (f.fork_repo_id, reach.commit_id) NOT IN (SELECT (repo_id, commit_id) FROM commits)
