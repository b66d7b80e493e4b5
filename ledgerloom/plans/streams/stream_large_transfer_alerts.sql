SELECT DISTINCT evt_tx_hash, evt_index, evt_block_time, token, symbol, from_address, to_address, raw_amount,
       raw_amount * unit_value AS transfer_value
FROM ${typed_transfers} JOIN ${token_day_quotes} USING (token, date)
WHERE transfer_value >= 10000
