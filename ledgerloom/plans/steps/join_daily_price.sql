SELECT transaction_hash, event_index, symbol AS collateral_token_symbol, price AS collateral_token_price,
       decimals AS collateral_token_decimals
FROM ${lending_events} LEFT JOIN token_prices ON lower(hex(contract_address)) = collateral_token AND day = date
