SELECT date_trunc('month', date)::DATE AS month, liquidator,
       rank() OVER (PARTITION BY month ORDER BY count(*) DESC) AS place,
       count(*) AS liquidations, count(DISTINCT transaction_hash) AS transactions, count(DISTINCT "user") AS users,
       ifnull(sum(collateral_value), 0) AS seized_value, ifnull(sum(debt_value), 0) AS repaid_value
FROM ${valued_flows}
WHERE is_liquidate = 1
GROUP BY month, liquidator
