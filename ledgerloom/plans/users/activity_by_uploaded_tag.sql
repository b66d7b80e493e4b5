WITH tags AS (
    SELECT DISTINCT lpad(lower(trim(fields[1], ' '))[3:], 64, '0') AS address, lower(trim(fields[2], ' ')) AS tag
    FROM ${csv_records}
    WHERE file_name = 'Address Tags.v2.csv' AND regexp_full_match(fields[1], '(?i) *0x[0-9a-f]{1,64} *') AND tag != ''
)
SELECT tag, count(DISTINCT address) AS addresses, count(DISTINCT "user") AS users, count("user") AS events,
       count(*) FILTER (is_liquidate = 1) AS liquidations
FROM tags LEFT JOIN ${position_flows} ON "user" = address
GROUP BY tag
