SELECT transaction_hash, event_index, date, block_time,
       keys[2] AS pool_address, keys[3] AS collateral_token, keys[4] AS debt_token,
       words[1] AS amount_deposited, words[3] AS collateral_is_negative, words[4] AS collateral_shares_delta,
       words[7] AS amount_borrowed, words[9] AS debt_is_negative, words[10] AS nominal_debt_delta,
       if(len(words) < 14, NULL, if(words[14] = 1, -words[13], words[13])) AS bad_debt,
       keys[5] AS user_if_liquidate, (kind = 'liquidation')::INT AS is_liquidate,
       if(kind = 'liquidation', keys[6], NULL) AS liquidator, (words[3] <= 1) IS TRUE AS has_valid_sign
FROM ${lending_log}
