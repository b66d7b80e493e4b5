FROM ${daily_user_balances}
ORDER BY date, "user" NULLS FIRST, asset NULLS FIRST, asset_symbol NULLS FIRST, asset_decimals NULLS FIRST,
         debt_asset NULLS FIRST, debt_asset_symbol NULLS FIRST, debt_decimals NULLS FIRST
LIMIT 20
