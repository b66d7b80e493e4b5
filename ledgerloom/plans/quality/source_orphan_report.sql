WITH links AS (
    SELECT 'event_transaction' AS link, block_time::DATE AS date, hex(transaction_hash) AS target,
           transaction_hash IN (SELECT transaction_hash FROM chain_transactions) AS found
    FROM chain_events
    UNION ALL
    SELECT 'transfer_call', evt_block_time::DATE, hex(evt_tx_hash), evt_tx_hash IN (SELECT tx_hash FROM contract_calls)
    FROM token_transfers
    UNION ALL
    SELECT 'call_block', block_time::DATE, block_number::TEXT, block_number IN (SELECT block_number FROM raw_blocks)
    FROM contract_calls
)
SELECT link, date, count(*) AS checked_rows, count(*) - count(target) AS null_references,
       count(target) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT target) FILTER (found IS NOT TRUE) AS missing_keys
FROM links
GROUP BY ALL
