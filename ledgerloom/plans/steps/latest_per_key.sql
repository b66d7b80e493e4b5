SELECT DISTINCT ON (sender_address) * FROM ${typed_transactions} ORDER BY block_time DESC, transaction_hash DESC
