WITH owners AS (
    SELECT lower(hex(contract_address)) AS pool_address, min(owner) AS pool_owner
    FROM lending_pools GROUP BY ALL HAVING count(name) > 0
), flows AS (SELECT *, date_trunc('month', date)::DATE AS month FROM ${position_flows} JOIN owners USING (pool_address))
SELECT ['month', 'pool', 'owner', 'total'][1 + bit_count(grouping(pool_owner, pool_address, month))] AS level,
       pool_owner, pool_address, month, count(*) AS events, sum(is_liquidate)::BIGINT AS liquidations,
       count(DISTINCT "user") AS users
FROM flows
GROUP BY ROLLUP (pool_owner, pool_address, month)
HAVING events > 0
