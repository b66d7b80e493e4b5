SELECT date, pool_address,
       (SELECT min(name) FROM lending_pools WHERE lower(hex(contract_address)) = pool_address) AS pool,
       count(*) AS events, count(DISTINCT "user") AS users,
       ifnull(sum(collateral_value) FILTER (collateral_delta > 0), 0) AS deposited_value,
       ifnull(sum(collateral_value) FILTER (collateral_delta < 0), 0) AS withdrawn_value,
       ifnull(sum(debt_value) FILTER (debt_delta > 0), 0) AS borrowed_value,
       ifnull(sum(debt_value) FILTER (debt_delta < 0), 0) AS repaid_value,
       count(*) FILTER (collateral_delta != 0 AND collateral_value IS NULL OR debt_delta != 0 AND debt_value IS NULL)
           AS unpriced_events
FROM ${valued_flows}
GROUP BY date, pool_address
