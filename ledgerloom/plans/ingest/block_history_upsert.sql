FROM ${typed_blocks}
WHERE block_timestamp >= DATE '2024-10-17' AND block_timestamp < DATE '2024-11-01'
  AND block_number IS NOT NULL AND block_hash IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY block_number ORDER BY block_timestamp DESC, block_hash DESC, gas_used DESC, gas_limit DESC, miner DESC
) = 1
