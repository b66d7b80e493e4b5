-- The distinct accumulator updates with a pool, an asset and a value, numbered in event order.
SELECT *, row_number() OVER (ORDER BY block_time, transaction_hash, event_index) AS turn
FROM (SELECT DISTINCT * FROM ${decode_rate_accumulators})
WHERE pool_address IS NOT NULL AND asset IS NOT NULL AND last_rate_accumulator IS NOT NULL
