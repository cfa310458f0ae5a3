-- Trees at every live ref head, by first-parent walk and nearest touch per path.
WITH RECURSIVE ev AS (SELECT DISTINCT ON (event_id) * FROM ref_updates ORDER BY event_id, received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_at DESC, event_id DESC) AS rn FROM ev),
heads AS (SELECT repo_id, ref_name, new_commit_id AS commit_id FROM r WHERE rn = 1 AND new_commit_id <> repeat('0', 40)
          AND new_commit_id IN (SELECT commit_id FROM commits)),
targets AS (SELECT commit_id FROM heads),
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
tree AS (SELECT h AS tree_commit_id, path, blob_id, mode FROM ranked WHERE rn = 1 AND is_set)
SELECT heads.repo_id, heads.ref_name, heads.commit_id, tree.path, tree.blob_id, tree.mode
FROM heads JOIN tree ON tree.tree_commit_id = heads.commit_id
