WITH states AS (
    SELECT *, sum(nominal) OVER (PARTITION BY "user", pool_address, collateral_token, debt_token ORDER BY turn)
           AS balance,
           balance > 0::BIGNUM AS is_open, balance - nominal > 0::BIGNUM AS was_open
    FROM ${exact_flows}
), numbered AS (
    SELECT *, count(*) FILTER (NOT was_open)
              OVER (PARTITION BY "user", pool_address, collateral_token, debt_token ORDER BY turn) AS episode
    FROM states WHERE is_open OR was_open
)
SELECT "user", pool_address, collateral_token, debt_token, episode, min(block_time) AS opened_at,
       if(bool_and(is_open), NULL, max(block_time)) AS closed_at, count(*) AS events,
       sum(is_liquidate)::BIGINT AS liquidations, TRY_CAST(max(balance)::TEXT AS DECIMAL(38, 0)) AS peak_nominal,
       CASE WHEN bool_and(is_open) THEN 'open' WHEN max_by(is_liquidate, turn) = 1 THEN 'liquidated' ELSE 'repaid' END
           AS outcome
FROM numbered
GROUP BY ALL
