WITH totals AS (
    SELECT collateral_token, "user", TRY_CAST(sum(collateral)::TEXT AS DECIMAL(38, 0)) AS net_supplied,
           count(DISTINCT pool_address) AS pools, max(block_time) AS last_event_at
    FROM ${exact_flows} GROUP BY ALL
)
SELECT collateral_token, (row_number() OVER (PARTITION BY collateral_token ORDER BY net_supplied DESC, "user"))::INT
       AS place,
       "user", net_supplied, pools, last_event_at
FROM totals
WHERE net_supplied > 0
QUALIFY place <= 20
