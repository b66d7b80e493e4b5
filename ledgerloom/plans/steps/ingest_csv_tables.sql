WITH files AS (
    SELECT replace(lower(split_part(file_name, '.', 1)), ' ', '_') AS table_name, file_name,
           bool_or(line_text != '') AS has_header
    FROM upload_lines WHERE file_name LIKE '%.csv' GROUP BY file_name
    QUALIFY file_name = max(file_name) OVER (PARTITION BY table_name)
)
SELECT table_name, file_name, count(fields) AS row_count
FROM files LEFT JOIN ${csv_records} USING (file_name)
WHERE has_header
GROUP BY ALL
