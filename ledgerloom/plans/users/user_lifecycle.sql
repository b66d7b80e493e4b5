WITH supplied AS (
    SELECT *, min(turn) FILTER (is_liquidate = 0 AND collateral_delta > 0) OVER (PARTITION BY "user") AS supply
    FROM ${exact_flows}
), borrowed AS (
    SELECT *, min(turn) FILTER (is_liquidate = 0 AND debt_delta > 0 AND turn >= supply) OVER (PARTITION BY "user")
           AS borrowing
    FROM supplied
)
SELECT "user", min(pool_address) FILTER (turn = supply) AS first_pool,
       min(block_time) FILTER (turn = supply) AS supplied_at,
       min(block_time) FILTER (turn = borrowing) AS borrowed_at,
       min(block_time) FILTER (turn > borrowing AND is_liquidate = 0 AND debt_delta < 0) AS repaid_at,
       min(block_time) FILTER (turn > borrowing AND is_liquidate = 1) AS liquidated_at
FROM borrowed
GROUP BY ALL
