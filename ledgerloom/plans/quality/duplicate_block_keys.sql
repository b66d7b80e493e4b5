WITH keyed AS (
    SELECT unnest(['block_number', 'block_hash']) AS column_name,
           unnest([block_number::TEXT, lower(hex(block_hash))]) AS key_value, block
    FROM raw_blocks block
)
SELECT column_name, key_value, count(*) AS row_count, count(DISTINCT block) AS versions
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
