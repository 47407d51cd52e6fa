SELECT * FROM file_versions
WHERE file_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY modified_at DESC, entry_id DESC) = 1
