WITH quotes AS ${token_day_quotes}
SELECT "user", pool_address, collateral_token, debt_token, loan.date,
       supplied * collateral.unit_value AS collateral_value,
       borrowed * debt.unit_value AS debt_value,
       if(collateral_value > 0, debt_value / collateral_value, NULL) AS loan_to_value
FROM ${daily_position_snapshots} loan
LEFT JOIN quotes collateral ON collateral.token = collateral_token AND collateral.date = loan.date
LEFT JOIN quotes debt ON debt.token = debt_token AND debt.date = loan.date
WHERE nominal_balance > 0 AND loan.date = (SELECT max(date) FROM ${position_flows})
