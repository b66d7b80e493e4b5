SELECT lower(hex(transaction_hash)) AS transaction_hash, lower(hex(sender_address)) AS sender_address,
       block_time, ingested_at
FROM chain_transactions
