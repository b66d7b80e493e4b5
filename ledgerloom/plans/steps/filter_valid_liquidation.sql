SELECT transaction_hash, event_index, is_liquidate, collateral_is_negative
FROM ${lending_events}
WHERE is_liquidate = 0 OR collateral_is_negative <= 1
