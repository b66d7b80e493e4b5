WITH flows AS (
    SELECT *, transaction_hash IN ${leverage_transactions} AS is_levered, greatest(debt, 0::BIGNUM) AS lent
    FROM ${exact_flows} WHERE is_liquidate = 0
)
SELECT date_trunc('week', date)::DATE AS week, collateral_token, debt_token,
       count(DISTINCT transaction_hash) AS transactions,
       count(DISTINCT transaction_hash) FILTER (is_levered) AS leveraged_transactions,
       count(DISTINCT "user") AS users, count(DISTINCT "user") FILTER (is_levered) AS leveraged_users,
       TRY_CAST(sum(lent)::TEXT AS DECIMAL(38, 0)) AS borrowed,
       TRY_CAST(sum(if(is_levered, lent, 0::BIGNUM))::TEXT AS DECIMAL(38, 0)) AS leveraged_borrowed
FROM flows
GROUP BY ALL
