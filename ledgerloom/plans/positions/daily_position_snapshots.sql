WITH closes AS ${daily_borrow_rates},
balances AS (
    SELECT calendar.date, "user", pool_address, collateral_token, debt_token,
           count(*) FILTER (flow.date = calendar.date) AS events,
           TRY_CAST(sum(shares)::TEXT AS DECIMAL(38, 0)) AS shares_balance,
           TRY_CAST(sum(nominal)::TEXT AS DECIMAL(38, 0)) AS nominal_balance
    FROM ${exact_flows} flow JOIN ${ledger_dates} calendar ON flow.date <= calendar.date
    GROUP BY ALL
)
SELECT held.*, shares_balance * ifnull(supply.closing_accumulator, 1) AS supplied,
       nominal_balance * ifnull(loan.closing_accumulator, 1) AS borrowed
FROM balances held
ASOF LEFT JOIN closes supply
  ON supply.pool_address = held.pool_address AND supply.asset = collateral_token AND held.date >= supply.date
ASOF LEFT JOIN closes loan ON loan.pool_address = held.pool_address AND loan.asset = debt_token
  AND held.date >= loan.date
WHERE events > 0 OR shares_balance IS DISTINCT FROM 0 OR nominal_balance IS DISTINCT FROM 0
