-- Every data line of the loaded files with its fields `f`, and the reason why it is bad, if it is.
SELECT *,
       CASE WHEN len(f) != len(kinds) THEN 'field_count'
            WHEN list_bool_or([
                f[i] IS NOT NULL AND NOT CASE kinds[i]
                    WHEN 'number' THEN regexp_full_match(f[i], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    WHEN 'integer' THEN regexp_full_match(f[i], ' *[+-]?\d+ *') AND try_cast(f[i] AS INT) IS NOT NULL
                    WHEN 'date' THEN length(trim(f[i])) = 10 AND try_strptime(f[i], '%Y-%m-%d') IS NOT NULL
                    WHEN 'time' THEN length(trim(f[i])) = 19 AND try_strptime(f[i], '%Y-%m-%d %H:%M:%S') IS NOT NULL
                    ELSE true END
                FOR i IN generate_series(1, len(f))
            ]) THEN 'bad_value' END AS reason
FROM (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM loaded_files JOIN landing_lines USING (file_id)
    WHERE line_no != 1 AND line_text != ''
)
