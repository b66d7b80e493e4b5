SELECT transaction_hash, sender_address FROM ${typed_transactions} WHERE block_time >= DATE '2024-07-01'
