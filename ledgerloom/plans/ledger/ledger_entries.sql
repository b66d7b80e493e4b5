-- The enriched ledger, still carrying each row's event index.
SELECT event_index, event.date, event.block_time, transaction_hash,
       collateral_token, collateral.symbol AS collateral_token_symbol, collateral.price AS collateral_token_price,
       collateral.decimals AS collateral_token_decimals,
       debt_token, debt.symbol AS debt_token_symbol, debt.price AS debt_token_price,
       debt.decimals AS debt_token_decimals,
       amount_deposited, amount_deposited / 10 ** collateral.decimals AS amount_deposited_adjusted,
       collateral_shares_delta,
       amount_borrowed, amount_borrowed / 10 ** debt.decimals AS amount_borrowed_adjusted, nominal_debt_delta, bad_debt,
       if(is_liquidate = 1, user_if_liquidate, sender_address) AS "user",
       pool_address, name AS pool, owner AS pool_owner,
       (transaction_hash IN ${leverage_transactions})::INT AS is_multiply,
       is_liquidate, collateral_is_negative, liquidators.liquidator
FROM ${lending_events} event
JOIN ${scan_transactions} USING (transaction_hash)
LEFT JOIN ${transaction_liquidators} liquidators USING (transaction_hash)
LEFT JOIN lending_pools ON lower(hex(contract_address)) = pool_address
LEFT JOIN ${event_quotes} collateral ON collateral.token = collateral_token AND collateral.date = event.date
LEFT JOIN ${event_quotes} debt ON debt.token = debt_token AND debt.date = event.date
