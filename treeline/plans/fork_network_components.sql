-- Connected components over fork links and shared commits.
WITH RECURSIVE h AS (SELECT DISTINCT c.commit_id, c.repo_id FROM commits c WHERE c.repo_id IN (SELECT repo_id FROM repositories)),
e AS (
  SELECT repo_id AS u, forked_from AS v FROM repositories WHERE forked_from IN (SELECT repo_id FROM repositories)
  UNION
  SELECT a.repo_id, b.repo_id FROM h a JOIN h b ON a.commit_id = b.commit_id AND a.repo_id <> b.repo_id
),
ee AS (SELECT u, v FROM e UNION SELECT v, u FROM e),
lab(v, l) AS (
  SELECT repo_id, repo_id FROM repositories
  UNION
  SELECT ee.v, lab.l FROM lab JOIN ee ON ee.u = lab.v
),
comp AS (SELECT v AS repo_id, min(l) AS component_id FROM lab GROUP BY 1),
sz AS (SELECT component_id, count(*) AS component_size FROM comp GROUP BY 1),
sh AS (
  SELECT comp.component_id, count(DISTINCT h.commit_id) AS shared_commits
  FROM h JOIN comp USING (repo_id)
  WHERE h.commit_id IN (SELECT commit_id FROM h GROUP BY 1 HAVING count(*) >= 2)
  GROUP BY 1
)
SELECT comp.repo_id, comp.component_id, sz.component_size::BIGINT AS component_size, coalesce(sh.shared_commits, 0)::BIGINT AS shared_commits
FROM comp JOIN sz USING (component_id) LEFT JOIN sh USING (component_id)
