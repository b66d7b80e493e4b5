WITH holdings AS (
    SELECT pool_address, collateral_token, "user", sum(shares) AS holding, sum(shares)::TEXT::DOUBLE AS size
    FROM ${exact_flows} GROUP BY ALL HAVING size > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pool_address, collateral_token ORDER BY holding DESC, "user") AS place
    FROM holdings
), spreads AS (
    SELECT pool_address, collateral_token, sum(abs((one.holding - other.holding)::TEXT::DOUBLE)) AS spread
    FROM holdings one JOIN holdings other USING (pool_address, collateral_token)
    GROUP BY ALL
)
SELECT pool_address, collateral_token, count(*) AS holders,
       TRY_CAST(sum(holding)::TEXT AS DECIMAL(38, 0)) AS total_shares,
       min_by("user", place) AS top_holder, sum(size) FILTER (place <= 10) / sum(size) AS top_ten_share,
       sum(size ** 2) / sum(size) ** 2 AS hhi, any_value(spread) / (2 * count(*) * sum(size)) AS gini
FROM ranked JOIN spreads USING (pool_address, collateral_token)
GROUP BY ALL
