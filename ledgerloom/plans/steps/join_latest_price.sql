SELECT transaction_hash, event_index, symbol AS collateral_token_latest_symbol, price AS collateral_token_latest_price,
       decimals AS collateral_token_latest_decimals
FROM ${lending_events} LEFT JOIN ${latest_token_prices} ON contract_address = collateral_token
