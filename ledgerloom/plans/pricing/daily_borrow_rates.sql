WITH closes AS (
    SELECT pool_address, asset, date, count(*) AS updates, max(block_time) AS closed_at,
           max_by(last_rate_accumulator, turn) AS closing_accumulator
    FROM ${usable_updates} GROUP BY ALL
)
SELECT *, (closing_accumulator / nullif(lag(closing_accumulator) OVER pair, 0) - 1) * 365 * 86400
          / epoch(closed_at - lag(closed_at) OVER pair) AS annual_rate
FROM closes
WINDOW pair AS (PARTITION BY pool_address, asset ORDER BY date)
