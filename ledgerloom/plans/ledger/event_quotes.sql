-- For each token and date that an event uses: a row per same-day price, or one without, filled in from the newest.
WITH uses AS (SELECT DISTINCT date, unnest([collateral_token, debt_token]) AS token FROM ${lending_events})
SELECT date, token, ifnull(today.symbol, newest.symbol) AS symbol, ifnull(today.price, newest.price) AS price,
       ifnull(today.decimals, newest.decimals) AS decimals
FROM uses
LEFT JOIN token_prices today ON lower(hex(today.contract_address)) = token AND today.day = date
LEFT JOIN ${latest_token_prices} newest ON newest.contract_address = token
