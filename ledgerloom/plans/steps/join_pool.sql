SELECT transaction_hash, event_index, pool_address, name AS pool, owner AS pool_owner
FROM ${lending_events} LEFT JOIN lending_pools ON lower(hex(contract_address)) = pool_address
