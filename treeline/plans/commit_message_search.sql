-- Commits whose lower-cased message contains 'fix'.
SELECT DISTINCT ON (repo_id, commit_id) repo_id, commit_id,
       regexp_replace(split_part(message, chr(10), 1), '^\s+|\s+$', '', 'g') AS subject, committed_at
FROM commits
WHERE message IS NOT NULL AND contains(lower(message), 'fix')
