WITH lags AS (
    SELECT 'chain_events' AS feed, (ingested_at::DATE - block_time::DATE)::INT AS lag_days FROM chain_events
    UNION ALL
    SELECT 'chain_transactions', (ingested_at::DATE - block_time::DATE)::INT FROM chain_transactions
)
SELECT DISTINCT feed, lag_days, count(*) OVER (PARTITION BY feed, lag_days) AS deliveries,
       cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS share_arrived
FROM lags
