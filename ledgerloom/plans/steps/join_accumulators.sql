WITH days AS (
    SELECT date, pool_address, asset AS collateral_token, count(*) AS accumulator_rows,
           sum(ifnull(last_rate_accumulator, 1)) AS accumulator_sum, max(last_rate_accumulator) AS accumulator_max
    FROM ${rate_accumulator_events} GROUP BY ALL
)
SELECT transaction_hash, event_index, accumulator_rows, accumulator_sum, accumulator_max
FROM ${lending_events} LEFT JOIN days USING (date, pool_address, collateral_token)
