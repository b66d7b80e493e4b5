SELECT date, block_time, transaction_hash, event_index, keys[2] AS pool_address, keys[3] AS asset,
       words[15]::TEXT::DOUBLE / 1e18 AS last_rate_accumulator, words[15] AS accumulator_units
FROM ${typed_log}
WHERE is_emitter AND kind = 'accumulator'
