WITH runs AS (
    SELECT *, TIMESTAMP '2024-09-15 12:00:00' AS _extracted_at
    FROM (WITH staged AS ${published_balances} FROM ${mart_rows})
    UNION ALL
    SELECT *, TIMESTAMP '2024-12-31 00:00:00'
    FROM (WITH staged AS ${daily_user_balances} FROM ${mart_rows})
    WHERE date >= DATE '2024-09-08'
), merged AS (
    FROM runs QUALIFY count(*) OVER (PARTITION BY date, "user", asset, debt_asset, _extracted_at) = 1
)
FROM merged QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY date, "user", asset, debt_asset)
