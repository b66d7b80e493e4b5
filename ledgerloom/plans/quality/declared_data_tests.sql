WITH staged AS ${daily_user_balances},
cells AS (
    SELECT 'raw_blocks' AS relation, unnest(['block_number', 'block_timestamp', 'block_hash']) AS column_name,
           unnest([block_number::TEXT, block_timestamp::TEXT, hex(block_hash)]) AS cell
    FROM raw_blocks
    UNION ALL
    SELECT 'token_transfers', unnest(['evt_block_time', 'evt_tx_hash', 'contract_address']),
           unnest([evt_block_time::TEXT, hex(evt_tx_hash), hex(contract_address)])
    FROM token_transfers
    UNION ALL
    SELECT 'contract_calls', unnest(['block_time', 'tx_hash']), unnest([block_time::TEXT, hex(tx_hash)])
    FROM contract_calls
    UNION ALL
    SELECT 'daily_user_balances', unnest(['date', 'user', 'asset']), unnest([date::TEXT, "user", asset]) FROM staged
    UNION ALL
    SELECT 'balances_mart', unnest(['date', 'user', 'asset', 'asset_symbol']),
           unnest([date::TEXT, "user", asset, asset_symbol])
    FROM ${mart_rows}
), declared AS (
    SELECT relation, unnest(names) AS column_name, test
    FROM (VALUES ('raw_blocks', ['block_number', 'block_timestamp', 'block_hash'], 'not_null'),
                 ('raw_blocks', ['block_number', 'block_hash'], 'unique'),
                 ('token_transfers', ['evt_block_time', 'evt_tx_hash', 'contract_address'], 'not_null'),
                 ('contract_calls', ['block_time', 'tx_hash'], 'not_null'),
                 ('daily_user_balances', ['date', 'user', 'asset'], 'not_null'),
                 ('balances_mart', ['date', 'user', 'asset', 'asset_symbol'], 'not_null')) listed(relation, names, test)
)
SELECT relation, column_name, test, ifnull(sum(copies), 0)::BIGINT AS checked_rows,
       ifnull(if(test = 'not_null', sum(copies) FILTER (cell IS NULL), count(cell) FILTER (copies > 1)), 0)::BIGINT
           AS failures,
       failures = 0 AS passed
FROM declared LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (relation, column_name)
GROUP BY relation, column_name, test
