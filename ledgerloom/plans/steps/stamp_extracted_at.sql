SELECT date, "user", asset, asset_symbol, asset_decimals, debt_asset, debt_asset_symbol, debt_decimals,
       TIMESTAMP '2024-09-15 12:00:00' AS _extracted_at
FROM ${daily_user_balances}
