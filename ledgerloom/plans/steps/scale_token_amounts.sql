SELECT transaction_hash, event_index, amount_deposited, amount_deposited / 10 ** decimals AS whole_tokens
FROM ${lending_events} LEFT JOIN ${latest_token_prices} ON contract_address = collateral_token
