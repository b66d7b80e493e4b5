SELECT DISTINCT ON (pool_address, asset) pool_address, asset, last_rate_accumulator, block_time, transaction_hash,
       event_index
FROM ${usable_updates}
ORDER BY turn DESC
