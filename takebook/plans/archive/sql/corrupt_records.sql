SELECT run_id, file_name, entry_id,
       CASE WHEN file_text IS NULL THEN 'unread' WHEN stripped(file_text) = '' THEN 'empty'
            WHEN strict_type(file_text) IS NOT NULL THEN 'not_object' ELSE 'malformed' END AS problem,
       (SELECT v.entry_id FROM file_versions v
        WHERE v.run_id = c.run_id AND v.file_name = c.file_name AND v.doc IS NOT NULL
        ORDER BY v.modified_at DESC, v.entry_id DESC LIMIT 1) AS restore_entry_id
FROM current_files c
WHERE is_record_file AND doc IS NULL
