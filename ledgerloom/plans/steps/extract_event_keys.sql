SELECT transaction_hash, event_index, keys[2] AS pool_address, keys[3] AS collateral_token, keys[4] AS debt_token,
       keys[5] AS user_if_liquidate, keys[6] AS liquidator
FROM ${lending_log}
