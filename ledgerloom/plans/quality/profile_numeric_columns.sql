WITH cells AS (
    SELECT unnest(['block_number', 'value_wei', 'gas_used', 'gas_price']) AS column_name,
           unnest([block_number, value_wei, gas_used, gas_price])::DOUBLE AS cell
    FROM (SELECT 1) LEFT JOIN contract_calls ON true
)
FROM ${cell_statistics}
