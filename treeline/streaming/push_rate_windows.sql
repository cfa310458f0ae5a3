-- Hourly push counts per repository over distinct events (first delivery of each event id).
WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher) AS rn, count(*) OVER (PARTITION BY event_id) AS deliveries FROM ref_updates) WHERE rn = 1)
SELECT repo_id, date_trunc('hour', pushed_at) AS window_start, count(*)::BIGINT AS n_events,
       count(DISTINCT ref_name)::BIGINT AS n_refs, count(DISTINCT lower(trim(pusher)))::BIGINT AS n_pushers,
       count(*) FILTER (WHERE new_commit_id = repeat('0', 40))::BIGINT AS n_deletes
FROM ev GROUP BY 1, 2
