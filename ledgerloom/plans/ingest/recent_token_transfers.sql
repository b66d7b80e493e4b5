SELECT evt_block_time, evt_tx_hash, token AS contract_address, from_address, to_address, raw_amount,
       raw_amount / 10 ** decimals AS amount
FROM ${typed_transfers} LEFT JOIN ${latest_token_prices} newest ON newest.contract_address = token
WHERE evt_block_time::DATE = DATE '2024-10-30'
