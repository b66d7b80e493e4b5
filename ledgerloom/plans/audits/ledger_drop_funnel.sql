SELECT date,
       CASE WHEN NOT is_emitter THEN 'foreign_emitter'
            WHEN date < DATE '2024-07-01' THEN 'before_start'
            WHEN transaction_hash NOT IN (SELECT transaction_hash FROM ${scan_transactions}) THEN 'no_transaction'
            WHEN (keys[2] IN (SELECT lower(hex(contract_address)) FROM lending_pools WHERE name IS NOT NULL))
                IS NOT TRUE
                THEN 'unknown_pool'
            WHEN kind = 'liquidation' AND (words[3] <= 1) IS NOT TRUE THEN 'invalid_liquidation'
            ELSE 'kept' END AS outcome,
       count(*) AS log_rows, count(DISTINCT (transaction_hash, event_index)) AS events
FROM ${typed_log}
WHERE kind IN ('position', 'liquidation')
GROUP BY 1, 2
