SELECT transaction_hash, event_index, block_time, "user", pool_address, collateral_token, debt_token,
       row_number() OVER history AS step,
       TRY_CAST((sum(collateral) OVER history)::TEXT AS DECIMAL(38, 0)) AS collateral_balance,
       TRY_CAST((sum(shares) OVER history)::TEXT AS DECIMAL(38, 0)) AS shares_balance,
       TRY_CAST((sum(debt) OVER history)::TEXT AS DECIMAL(38, 0)) AS debt_balance,
       TRY_CAST((sum(nominal) OVER history)::TEXT AS DECIMAL(38, 0)) AS nominal_balance
FROM ${exact_flows}
WINDOW history AS (PARTITION BY "user", pool_address, collateral_token, debt_token ORDER BY turn)
