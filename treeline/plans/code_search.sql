-- Lines with the word TODO in default branch head files.
WITH RECURSIVE ev AS (SELECT DISTINCT ON (event_id) * FROM ref_updates ORDER BY event_id, received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_at DESC, event_id DESC) AS rn FROM ev),
heads AS (
  SELECT p.repo_id, r.new_commit_id AS commit_id FROM repositories p JOIN r ON r.repo_id = p.repo_id
   AND r.ref_name = 'refs/heads/' || p.default_branch AND r.rn = 1 AND r.new_commit_id <> repeat('0', 40)
),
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
tree AS (SELECT h AS tree_commit_id, path, blob_id, mode FROM ranked WHERE rn = 1 AND is_set),
f AS (SELECT heads.repo_id, tree.path, tree.blob_id FROM heads JOIN tree ON tree.tree_commit_id = heads.commit_id
      WHERE tree.mode IN ('100644', '100755')),
b AS (SELECT blob_id, arg_min(content, repo_id) AS content FROM blobs WHERE NOT is_binary AND content IS NOT NULL GROUP BY 1),
parts AS (
  SELECT f.repo_id, f.path, string_split(b.content, chr(10)) AS p FROM f JOIN b USING (blob_id)
),
l AS (
  SELECT repo_id, path, generate_subscripts(p, 1) AS i, unnest(p) AS piece, len(p) AS n FROM parts
)
SELECT repo_id, path, i::INTEGER AS line_no, regexp_replace(piece, '\r$', '') AS line
FROM l
WHERE NOT (i = n AND piece = '')
  AND regexp_matches(regexp_replace(piece, '\r$', ''), '(^|[^\p{L}\p{Nd}_])TODO([^\p{L}\p{Nd}_]|$)')
