SELECT DISTINCT transaction_hash, event_index, event.block_time, date,
       if(kind = 'liquidation', keys[5], sender_address) AS "user",
       keys[2] AS pool_address, keys[3] AS collateral_token, keys[4] AS debt_token,
       ifnull(if(words[3] = 1, -words[1], words[1]), 0) AS collateral_delta,
       ifnull(if(words[3] = 1, -words[4], words[4]), 0) AS shares_delta,
       ifnull(if(words[9] = 1, -words[7], words[7]), 0) AS debt_delta,
       ifnull(if(words[9] = 1, -words[10], words[10]), 0) AS nominal_delta,
       (kind = 'liquidation')::INT AS is_liquidate, if(kind = 'liquidation', keys[6], NULL) AS liquidator
FROM ${lending_log} event LEFT JOIN ${typed_transactions} USING (transaction_hash)
WHERE if(kind = 'liquidation', keys[5], sender_address) || keys[2] || keys[3] || keys[4] IS NOT NULL
