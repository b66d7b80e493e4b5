SELECT transaction_hash, event_index, symbol AS collateral_token_symbol, price AS collateral_token_price,
       decimals AS collateral_token_decimals
FROM ${lending_events} event LEFT JOIN ${event_quotes} quotes ON token = collateral_token AND quotes.date = event.date
