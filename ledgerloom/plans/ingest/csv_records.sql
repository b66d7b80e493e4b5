-- The accepted records of every uploaded file, as lists of fields.
WITH lines AS (
    SELECT file_name, line_id, regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS is_sound,
           list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
                          lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''))
                              AS fields
    FROM upload_lines
    WHERE line_text != ''
)
SELECT file_name, fields
FROM lines
WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
QUALIFY is_sound AND row_number() OVER file > 1 AND len(fields) = first(len(fields)) OVER file
