WITH marked AS (
    SELECT *, (block_time <= lag(block_time) OVER (PARTITION BY sender_address ORDER BY block_time)
           + INTERVAL 30 MINUTES)
              IS NOT TRUE AS opens
    FROM ${typed_transactions} WHERE sender_address IS NOT NULL
), started AS (
    SELECT *, max(block_time) FILTER (opens) OVER (PARTITION BY sender_address ORDER BY block_time) AS session_start
    FROM marked
)
SELECT sender_address, session_start, max(block_time) AS session_end, count(*) AS transactions FROM started GROUP BY ALL
