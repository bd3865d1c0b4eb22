-- Each id's last entry in the archive documents.
SELECT DISTINCT ON (event_id) * EXCLUDE (file_id, entry_pos)
FROM import_archive_files
ORDER BY event_id, file_id DESC, entry_pos DESC
