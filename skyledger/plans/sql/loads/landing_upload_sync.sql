WITH files AS (
    SELECT file_id, folder, file_name, count(line_no) AS lines
    FROM landing_files LEFT JOIN landing_lines USING (file_id)
    GROUP BY ALL
)
SELECT inbox.file_id, inbox.file_name,
       CASE WHEN NOT ends_with(inbox.file_name, '.csv') THEN 'ignored'
            WHEN lake.file_id IS NOT NULL THEN 'skipped'
            ELSE 'uploaded' END AS outcome,
       CASE outcome WHEN 'skipped' THEN lake.lines WHEN 'uploaded' THEN inbox.lines END AS lake_lines
FROM files inbox
LEFT JOIN files lake ON lake.folder = 'lake' AND lake.file_name = inbox.file_name
WHERE inbox.folder = 'inbox'
