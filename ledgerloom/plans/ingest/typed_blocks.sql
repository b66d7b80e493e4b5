SELECT * REPLACE (lower(hex(block_hash)) AS block_hash, lower(hex(miner)) AS miner) FROM raw_blocks
