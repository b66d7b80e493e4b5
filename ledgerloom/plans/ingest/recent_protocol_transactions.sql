FROM ${protocol_transactions} WHERE block_time >= DATE '2024-10-30'
