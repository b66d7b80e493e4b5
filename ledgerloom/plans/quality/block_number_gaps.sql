SELECT below + 1 AS first_missing, block_number - 1 AS last_missing, block_number - below - 1 AS missing_blocks
FROM (SELECT block_number, lag(block_number) OVER (ORDER BY block_number) AS below FROM raw_blocks)
WHERE block_number - below > 1
