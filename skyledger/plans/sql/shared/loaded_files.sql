-- Each CSV file that gets loaded, once per data set it belongs to.
SELECT dataset, kinds, file_id, file_name, CASE folder WHEN 'lake' THEN 1 ELSE 2 END AS load_no
FROM landing_files
JOIN dataset_names ON contains(file_name, file_word)
WHERE ends_with(file_name, '.csv')
  AND (folder = 'lake'
       OR folder = 'inbox' AND file_name NOT IN (SELECT file_name FROM landing_files WHERE folder = 'lake'))
