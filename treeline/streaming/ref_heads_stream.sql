-- Current head of every live ref over distinct events (first delivery of each event id).
WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher) AS rn, count(*) OVER (PARTITION BY event_id) AS deliveries FROM ref_updates) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_at DESC, event_id DESC) AS rn2,
             count(*) OVER (PARTITION BY repo_id, ref_name) AS n FROM ev)
SELECT repo_id, ref_name, new_commit_id AS head_commit_id, pushed_at AS updated_at, n::BIGINT AS n_updates
FROM r WHERE rn2 = 1 AND new_commit_id <> repeat('0', 40)
