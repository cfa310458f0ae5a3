-- Revert notes linked to the reverted commit of the same repository.
WITH c AS (SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id, message FROM commits),
r AS (
  SELECT DISTINCT repo_id, commit_id AS revert_commit_id,
         lower(unnest(regexp_extract_all(message, 'This reverts commit ([0-9a-fA-F]{40})\.', 1))) AS reverted_commit_id
  FROM c WHERE message IS NOT NULL
)
SELECT r.repo_id, revert_commit_id, reverted_commit_id,
       EXISTS (SELECT 1 FROM c WHERE c.repo_id = r.repo_id AND c.commit_id = r.reverted_commit_id) AS reverted_exists
FROM r
