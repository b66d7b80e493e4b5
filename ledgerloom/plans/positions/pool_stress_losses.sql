WITH quotes AS MATERIALIZED ${token_day_quotes},
scenarios AS (SELECT DISTINCT date FROM quotes WHERE date > (SELECT min(date) FROM quotes)),
usable AS (FROM quotes WHERE price_source = 'same_day' AND price > 0 AND isfinite(price)),
moves AS (
    SELECT today.token, today.date, today.price / before.price AS move
    FROM usable today JOIN usable before ON before.token = today.token AND before.date = today.date - 1
), stressed AS (
    SELECT pool_address, scenarios.date AS scenario_date,
           ifnull(isfinite(collateral_value) AND isfinite(debt_value), false) AS is_valued,
           if(is_valued, greatest(collateral_value, 0) * ifnull(c.move, 1), 0) AS collateral,
           if(is_valued, debt_value * ifnull(d.move, 1), 0) AS debt
    FROM ${position_loan_to_value} CROSS JOIN scenarios
    LEFT JOIN moves c ON c.token = collateral_token AND c.date = scenarios.date
    LEFT JOIN moves d ON d.token = debt_token AND d.date = scenarios.date
)
SELECT pool_address, scenario_date, count(*) FILTER (is_valued) AS valued_loans,
       count(*) FILTER (NOT is_valued) AS unvalued_loans, sum(collateral) AS stressed_collateral,
       sum(debt) AS stressed_debt, sum(greatest(debt - collateral, 0)) AS uncovered_debt
FROM stressed
GROUP BY ALL
