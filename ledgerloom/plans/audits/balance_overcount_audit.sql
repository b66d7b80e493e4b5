WITH entries AS (
    SELECT date, pool_address, collateral_token, count(DISTINCT (transaction_hash, event_index)) AS events,
           count(*) AS ledger_rows
    FROM ${counted_entries} GROUP BY ALL
), updates AS (
    SELECT date, pool_address, asset AS collateral_token, count(*) AS found FROM ${rate_accumulator_events} GROUP BY ALL
)
SELECT entries.*, ifnull(found, 0) AS accumulator_rows, ledger_rows * ifnull(found, 1) AS counted_rows,
       counted_rows / events AS overcount
FROM entries LEFT JOIN updates USING (date, pool_address, collateral_token)
