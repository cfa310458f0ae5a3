-- Events whose old commit is not the previous event's new commit of the ref.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM ref_updates ORDER BY event_id, received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher),
l AS (
  SELECT *, coalesce(lag(new_commit_id) OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_at, event_id), repeat('0', 40)) AS expected_old
  FROM ev
)
SELECT event_id, repo_id, ref_name, pushed_at, old_commit_id, expected_old FROM l WHERE old_commit_id <> expected_old
