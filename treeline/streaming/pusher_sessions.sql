-- Sessions of each pusher split by more than thirty idle minutes, over distinct events.
WITH ev AS (SELECT event_id, repo_id, pushed_at, lower(trim(pusher)) AS pusher FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher) AS rn, count(*) OVER (PARTITION BY event_id) AS deliveries FROM ref_updates) WHERE rn = 1)),
l AS (SELECT *, lag(pushed_at) OVER (PARTITION BY pusher ORDER BY pushed_at, event_id) AS prev FROM ev),
m AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(pushed_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS starts FROM l),
s AS (SELECT *, sum(starts) OVER (PARTITION BY pusher ORDER BY pushed_at, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT pusher, min(pushed_at) AS session_start, max(pushed_at) AS session_end,
       count(*)::BIGINT AS n_events, count(DISTINCT repo_id)::BIGINT AS n_repos
FROM s GROUP BY pusher, sid
