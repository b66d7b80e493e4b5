SELECT block_time, lower(hex(tx_hash)) AS tx_hash, lower(hex(user_address)) AS user_address,
       lower(hex(contract_address)) AS contract_address, protocol, value_wei / 1e18 AS eth_value,
       gas_used::HUGEINT * gas_price / 1e18 AS tx_fee_eth
FROM contract_calls JOIN ${protocol_listings} USING (contract_address)
WHERE block_time >= DATE '2024-10-17' AND block_time < DATE '2024-10-31'
