-- Path-level differences between consecutive release tag trees.
WITH RECURSIVE ev AS (SELECT DISTINCT ON (event_id) * FROM ref_updates ORDER BY event_id, received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher),
tg AS (
  SELECT repo_id, ref_name AS tag, new_commit_id AS tc,
         row_number() OVER (PARTITION BY repo_id ORDER BY pushed_at, ref_name, event_id) AS k
  FROM ev WHERE ref_name LIKE 'refs/tags/%' AND old_commit_id = repeat('0', 40)
),
pairs AS (SELECT a.repo_id, b.tag AS from_tag, a.tag AS to_tag, b.tc AS old_c, a.tc AS new_c
          FROM tg a JOIN tg b ON a.repo_id = b.repo_id AND b.k = a.k - 1),
targets AS (SELECT old_c AS commit_id FROM pairs UNION SELECT new_c FROM pairs),
c AS (SELECT DISTINCT ON (commit_id) commit_id, parent_ids FROM commits),
fc AS (SELECT DISTINCT ON (commit_id, path) * FROM file_changes),
touch AS (
  SELECT commit_id, path, true AS is_set, new_blob_id AS blob_id, new_mode AS mode FROM fc WHERE change_type IN ('A', 'M', 'T', 'R')
  UNION ALL SELECT commit_id, path, false, NULL, NULL FROM fc WHERE change_type = 'D'
  UNION ALL SELECT commit_id, old_path, false, NULL, NULL FROM fc WHERE change_type = 'R' AND old_path IS NOT NULL
),
chain(h, commit_id, dist) AS (
  SELECT DISTINCT commit_id, commit_id, 0 FROM targets
  UNION ALL
  SELECT chain.h, c.parent_ids[1], chain.dist + 1 FROM chain JOIN c ON c.commit_id = chain.commit_id
  WHERE c.parent_ids[1] IN (SELECT commit_id FROM c)
),
ranked AS (
  SELECT chain.h, touch.path, touch.is_set, touch.blob_id, touch.mode,
         row_number() OVER (PARTITION BY chain.h, touch.path ORDER BY chain.dist, touch.is_set DESC) AS rn
  FROM chain JOIN touch ON touch.commit_id = chain.commit_id
),
tree AS (SELECT h AS tree_commit_id, path, blob_id, mode FROM ranked WHERE rn = 1 AND is_set),
o AS (SELECT pairs.repo_id, from_tag, to_tag, path, blob_id, mode FROM pairs JOIN tree ON tree.tree_commit_id = pairs.old_c),
n AS (SELECT pairs.repo_id, from_tag, to_tag, path, blob_id, mode FROM pairs JOIN tree ON tree.tree_commit_id = pairs.new_c),
j AS (
  SELECT coalesce(o.repo_id, n.repo_id) AS repo_id, coalesce(o.from_tag, n.from_tag) AS from_tag,
         coalesce(o.to_tag, n.to_tag) AS to_tag, coalesce(o.path, n.path) AS path,
         o.path IS NOT NULL AS in_old, n.path IS NOT NULL AS in_new,
         o.blob_id AS old_blob_id, n.blob_id AS new_blob_id, o.mode AS old_mode, n.mode AS new_mode
  FROM o FULL JOIN n ON o.repo_id = n.repo_id AND o.from_tag = n.from_tag AND o.to_tag = n.to_tag AND o.path = n.path
)
SELECT repo_id, from_tag, to_tag, path,
       CASE WHEN NOT in_old THEN 'insert' WHEN NOT in_new THEN 'delete' ELSE 'update' END AS _op,
       old_blob_id, new_blob_id, old_mode, new_mode
FROM j
WHERE NOT in_old OR NOT in_new OR old_blob_id IS DISTINCT FROM new_blob_id OR old_mode IS DISTINCT FROM new_mode
