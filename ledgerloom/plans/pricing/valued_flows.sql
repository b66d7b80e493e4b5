-- The signed ledger with the money value of each change's magnitude.
WITH quotes AS ${token_day_quotes}
SELECT flow.*, abs(collateral_delta) * collateral.unit_value AS collateral_value,
       abs(debt_delta) * debt.unit_value AS debt_value
FROM ${position_flows} flow
LEFT JOIN quotes collateral ON collateral.token = collateral_token AND collateral.date = flow.date
LEFT JOIN quotes debt ON debt.token = debt_token AND debt.date = flow.date
