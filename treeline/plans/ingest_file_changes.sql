-- Valid, de-duplicated change rows.
WITH v AS (
  SELECT * FROM file_changes
  WHERE change_type IN ('A', 'M', 'D', 'R', 'T')
    AND CASE change_type
          WHEN 'A' THEN old_blob_id IS NULL AND old_mode IS NULL AND new_blob_id IS NOT NULL AND new_mode IS NOT NULL
          WHEN 'D' THEN old_blob_id IS NOT NULL AND old_mode IS NOT NULL AND new_blob_id IS NULL AND new_mode IS NULL
          ELSE old_blob_id IS NOT NULL AND old_mode IS NOT NULL AND new_blob_id IS NOT NULL AND new_mode IS NOT NULL END
    AND CASE WHEN change_type = 'R' THEN old_path IS NOT NULL AND old_path <> path ELSE old_path IS NULL END
    AND (old_blob_id IS NULL OR regexp_full_match(old_blob_id, '[0-9a-f]{40}'))
    AND (new_blob_id IS NULL OR regexp_full_match(new_blob_id, '[0-9a-f]{40}'))
    AND commit_id IN (SELECT commit_id FROM commits)
)
SELECT DISTINCT ON (commit_id, path) commit_id, path, repo_id, old_path, change_type, old_blob_id, new_blob_id,
       old_mode, new_mode, lines_added, lines_deleted
FROM v
