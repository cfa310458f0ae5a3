-- Status of each staged path against the base commit tree.
WITH RECURSIVE ie AS (SELECT DISTINCT ON (workspace_id, seq) * FROM index_entries),
nw AS (SELECT *, row_number() OVER (PARTITION BY workspace_id, path ORDER BY seq DESC) AS rn FROM ie),
newest AS (SELECT * FROM nw WHERE rn = 1),
targets AS (SELECT DISTINCT base_commit_id AS commit_id FROM newest),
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
SELECT n.workspace_id, n.path, n.repo_id,
       CASE WHEN n.stage IN (1, 2, 3) THEN 'conflict'
            WHEN tree.path IS NULL AND n.blob_id IS NOT NULL THEN 'added'
            WHEN tree.path IS NOT NULL AND n.blob_id IS NULL THEN 'deleted'
            WHEN tree.path IS NOT NULL AND (n.blob_id IS DISTINCT FROM tree.blob_id OR n.mode IS DISTINCT FROM tree.mode) THEN 'modified'
            ELSE 'unchanged' END AS status,
       tree.blob_id AS base_blob_id,
       CASE WHEN n.stage IN (1, 2, 3) THEN NULL ELSE n.blob_id END AS staged_blob_id
FROM newest n LEFT JOIN tree ON tree.tree_commit_id = n.base_commit_id AND tree.path = n.path
