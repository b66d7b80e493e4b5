FROM ${typed_blocks} WHERE block_timestamp >= DATE '2024-10-24' AND block_timestamp < DATE '2024-10-31'
