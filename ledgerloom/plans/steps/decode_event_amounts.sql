SELECT transaction_hash, event_index, amount_deposited, collateral_is_negative, collateral_shares_delta,
       amount_borrowed, debt_is_negative, nominal_debt_delta
FROM ${lending_events}
