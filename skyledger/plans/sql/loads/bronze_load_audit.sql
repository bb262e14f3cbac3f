SELECT dataset, file_name, count(line_no) AS lines_parsed, count(line_no) FILTER (reason IS NULL) AS lines_loaded,
       count(reason) AS lines_bad, min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       CASE WHEN lines_bad = 0 THEN 'loaded' WHEN lines_loaded = 0 THEN 'failed' ELSE 'partial' END AS load_status
FROM loaded_files LEFT JOIN judged_lines USING (dataset, file_name)
GROUP BY dataset, file_name
