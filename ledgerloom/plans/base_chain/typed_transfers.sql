SELECT lower(hex(evt_tx_hash)) AS evt_tx_hash, evt_index, evt_block_time, evt_block_time::DATE AS date,
       lower(hex(contract_address)) AS token, lower(hex(from_address)) AS from_address,
       lower(hex(to_address)) AS to_address, raw_amount, ifnull(raw_amount, 0)::TEXT::BIGNUM AS units
FROM token_transfers
