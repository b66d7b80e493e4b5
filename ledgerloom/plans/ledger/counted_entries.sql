-- The ledger rows that count toward the balances.
SELECT * FROM ${ledger_entries} WHERE pool IS NOT NULL AND (is_liquidate = 0 OR collateral_is_negative <= 1)
