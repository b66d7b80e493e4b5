WITH flows AS ${exact_flows},
movements AS (
    SELECT date, pool_address, collateral_token AS token, collateral AS supplied, 0::BIGNUM AS lent
    FROM flows WHERE collateral_delta != 0
    UNION ALL
    SELECT date, pool_address, debt_token, 0::BIGNUM, debt FROM flows WHERE debt_delta != 0
), totals AS (
    SELECT calendar.date, pool_address, token, TRY_CAST(sum(supplied)::TEXT AS DECIMAL(38, 0)) AS collateral,
           TRY_CAST(sum(lent)::TEXT AS DECIMAL(38, 0)) AS debt, (sum(supplied) - sum(lent))::TEXT::DOUBLE AS locked
    FROM movements JOIN ${ledger_dates} calendar ON movements.date <= calendar.date
    GROUP BY ALL
)
SELECT date, pool_address, token, collateral, debt, if(collateral > 0, debt::DOUBLE / collateral, NULL) AS utilization,
       if(collateral IS NULL OR debt IS NULL, NULL, locked * unit_value) AS locked_value
FROM totals LEFT JOIN ${token_day_quotes} USING (token, date)
