SELECT transaction_hash, event_index, block_time FROM ${typed_log} WHERE date >= DATE '2024-07-01'
