WITH members AS (
    SELECT DISTINCT transaction_hash, event_index, keys,
           time_bucket(INTERVAL 15 MINUTES, block_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${typed_log}
    WHERE is_emitter AND kind = 'liquidation' AND ingested_at <= block_time + INTERVAL 24 HOURS
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, keys[2] AS pool_address, count(*) AS liquidations,
       count(DISTINCT keys[5]) AS accounts, count(DISTINCT keys[6]) AS liquidators
FROM members
GROUP BY ALL
