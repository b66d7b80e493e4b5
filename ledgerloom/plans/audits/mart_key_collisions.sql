SELECT date, "user", asset, count(*) AS row_count, count(DISTINCT ifnull(debt_asset, 'none')) AS debt_assets,
       row_count > debt_assets AS still_collides
FROM ${daily_user_balances}
GROUP BY date, "user", asset
HAVING row_count > 1
