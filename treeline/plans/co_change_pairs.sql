-- Path pairs changed together in at least three non-merge commits of a repository.
WITH m AS (SELECT DISTINCT commit_id FROM commits WHERE len(parent_ids) >= 2),
fc AS (SELECT DISTINCT repo_id, commit_id, path FROM file_changes WHERE commit_id NOT IN (SELECT commit_id FROM m)),
pc AS (SELECT repo_id, path, count(*) AS n FROM fc GROUP BY 1, 2),
pairs AS (
  SELECT a.repo_id, a.path AS path_a, b.path AS path_b, count(*) AS n_commits
  FROM fc a JOIN fc b ON a.repo_id = b.repo_id AND a.commit_id = b.commit_id AND a.path < b.path
  GROUP BY 1, 2, 3
)
SELECT pairs.repo_id, path_a, path_b, n_commits::BIGINT AS n_commits,
       n_commits / pa.n AS confidence_ab, n_commits / pb.n AS confidence_ba
FROM pairs JOIN pc pa ON pa.repo_id = pairs.repo_id AND pa.path = path_a
           JOIN pc pb ON pb.repo_id = pairs.repo_id AND pb.path = path_b
WHERE n_commits >= 3
