-- Open requests whose target commit is not the target branch head.
WITH RECURSIVE ev AS (SELECT DISTINCT ON (event_id) * FROM ref_updates ORDER BY event_id, received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_at DESC, event_id DESC) AS rn FROM ev),
o AS (
  SELECT m.mr_id, m.repo_id, m.target_commit_id,
         CASE WHEN r.new_commit_id <> repeat('0', 40) THEN r.new_commit_id END AS target_head_id
  FROM merge_requests m LEFT JOIN r ON r.repo_id = m.repo_id AND r.ref_name = m.target_ref AND r.rn = 1
  WHERE m.state = 'open'
),
c AS (SELECT DISTINCT repo_id, commit_id, parent_ids FROM commits),
ah(mr_id, repo_id, commit_id) AS (
  SELECT mr_id, repo_id, target_head_id FROM o WHERE target_head_id IS NOT NULL
  UNION
  SELECT x.mr_id, x.repo_id, unnest(c.parent_ids) FROM ah x JOIN c ON c.repo_id = x.repo_id AND c.commit_id = x.commit_id
),
atc(mr_id, repo_id, commit_id) AS (
  SELECT mr_id, repo_id, target_commit_id FROM o WHERE target_head_id IS NOT NULL
  UNION
  SELECT x.mr_id, x.repo_id, unnest(c.parent_ids) FROM atc x JOIN c ON c.repo_id = x.repo_id AND c.commit_id = x.commit_id
)
SELECT mr_id, repo_id, target_head_id,
       target_head_id IS NULL OR target_head_id <> target_commit_id AS outdated,
       CASE WHEN target_head_id IS NULL THEN NULL
            WHEN target_head_id = target_commit_id THEN 0
            ELSE (SELECT count(*) FROM ah WHERE ah.mr_id = o.mr_id
                  AND (ah.mr_id, ah.commit_id) NOT IN (SELECT (mr_id, commit_id) FROM atc)) END::BIGINT AS new_target_commits
FROM o
