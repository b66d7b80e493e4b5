WITH days AS (
    SELECT pool_address, debt_token, date, count(*) AS liquidations, count(*) FILTER (bad_debt > 0) AS write_offs,
           sum(ifnull(bad_debt, 0)::TEXT::BIGNUM) AS total
    FROM (SELECT DISTINCT * FROM ${lending_events} WHERE is_liquidate = 1)
    GROUP BY ALL
)
SELECT days.* EXCLUDE (total), TRY_CAST(total::TEXT AS DECIMAL(38, 0)) AS bad_debt,
       TRY_CAST((sum(total) OVER (PARTITION BY pool_address, debt_token ORDER BY days.date))::TEXT AS DECIMAL(38, 0))
           AS bad_debt_to_date,
       bad_debt * unit_value AS bad_debt_value
FROM days LEFT JOIN ${token_day_quotes} quotes ON token = debt_token AND quotes.date = days.date
