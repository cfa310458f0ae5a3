-- Default branch history along first parents, head at position 0.
WITH RECURSIVE ev AS (SELECT DISTINCT ON (event_id) * FROM ref_updates ORDER BY event_id, received_at, pushed_at, repo_id, ref_name, new_commit_id, old_commit_id, pusher),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_at DESC, event_id DESC) AS rn FROM ev),
h AS (
  SELECT p.repo_id, r.new_commit_id AS head FROM repositories p JOIN r ON r.repo_id = p.repo_id
   AND r.ref_name = 'refs/heads/' || p.default_branch AND r.rn = 1 AND r.new_commit_id <> repeat('0', 40)
),
c AS (SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, parent_ids, committed_at FROM commits),
w(repo_id, position, commit_id) AS (
  SELECT h.repo_id, 0, h.head FROM h JOIN c ON c.repo_id = h.repo_id AND c.commit_id = h.head
  UNION ALL
  SELECT w.repo_id, w.position + 1, c.parent_ids[1]
  FROM w JOIN c ON c.repo_id = w.repo_id AND c.commit_id = w.commit_id
  JOIN c p ON p.repo_id = w.repo_id AND p.commit_id = c.parent_ids[1]
)
SELECT w.repo_id, w.position::BIGINT AS position, w.commit_id, c.committed_at
FROM w JOIN c ON c.repo_id = w.repo_id AND c.commit_id = w.commit_id
