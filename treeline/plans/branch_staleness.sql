-- Live branches with idle days up to the latest push of all events.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM ref_updates ORDER BY event_id, received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_at DESC, event_id DESC) AS rn FROM ev),
e AS (SELECT max(pushed_at) AS data_end FROM ev)
SELECT repo_id, ref_name, pushed_at AS last_pushed_at,
       floor(date_diff('second', pushed_at, data_end) / 86400)::BIGINT AS idle_days_now,
       floor(date_diff('second', pushed_at, data_end) / 86400) >= 90 AS stale
FROM r, e WHERE rn = 1 AND ref_name LIKE 'refs/heads/%' AND new_commit_id <> repeat('0', 40)
