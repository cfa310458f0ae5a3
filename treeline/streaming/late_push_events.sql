-- Events whose first delivery came more than an hour after the push.
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher) AS rn, count(*) OVER (PARTITION BY event_id) AS deliveries FROM ref_updates) WHERE rn = 1)
SELECT event_id, repo_id, ref_name, pushed_at, received_at,
       ((epoch_us(received_at) - epoch_us(pushed_at)) // 1000000)::BIGINT AS lag_seconds, (deliveries - 1)::BIGINT AS redeliveries
FROM f WHERE (epoch_us(received_at) - epoch_us(pushed_at)) // 1000000 > 3600
