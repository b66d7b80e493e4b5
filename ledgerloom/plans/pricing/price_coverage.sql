WITH uses AS (
    SELECT date, unnest([collateral_token, debt_token]) AS token, unnest(['collateral', 'debt']) AS side
    FROM ${lending_events}
)
SELECT token, side,
       CASE WHEN EXISTS (FROM token_prices today
                         WHERE lower(hex(today.contract_address)) = token AND today.day = date
                           AND today.price IS NOT NULL)
                THEN 'same_day'
            WHEN newest.price IS NULL THEN 'unpriced' WHEN newest.day > date THEN 'future' ELSE 'stale' END AS coverage,
       count(*) AS events, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date
FROM uses LEFT JOIN ${latest_token_prices} newest ON newest.contract_address = token
WHERE token IS NOT NULL
GROUP BY 1, 2, 3
