-- Trees of unblocked workspaces after applying their staged entries.
WITH RECURSIVE ie AS (SELECT DISTINCT ON (workspace_id, seq) * FROM index_entries),
nw AS (SELECT *, row_number() OVER (PARTITION BY workspace_id, path ORDER BY seq DESC) AS rn FROM ie),
newest AS (SELECT * FROM nw WHERE rn = 1),
blocked AS (SELECT DISTINCT workspace_id FROM newest WHERE stage IN (1, 2, 3)),
wb AS (SELECT workspace_id, arg_max(base_commit_id, seq) AS base, arg_max(repo_id, seq) AS repo_id FROM ie
       WHERE workspace_id NOT IN (SELECT workspace_id FROM blocked) GROUP BY 1),
targets AS (SELECT DISTINCT base AS commit_id FROM wb),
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
bt AS (SELECT wb.workspace_id, wb.repo_id, tree.path, tree.blob_id, tree.mode FROM wb JOIN tree ON tree.tree_commit_id = wb.base),
st AS (SELECT n.* FROM newest n JOIN wb USING (workspace_id))
SELECT workspace_id, repo_id, path, blob_id, mode FROM bt
WHERE (workspace_id, path) NOT IN (SELECT (workspace_id, path) FROM st)
UNION ALL
SELECT st.workspace_id, wb.repo_id, st.path, st.blob_id, st.mode FROM st JOIN wb USING (workspace_id) WHERE st.blob_id IS NOT NULL
