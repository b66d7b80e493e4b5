SELECT date, "user", asset, asset_symbol, asset_decimals, debt_asset, debt_asset_symbol, debt_decimals,
       TRY_CAST(total_supplied_adjusted AS DECIMAL(38, 18)) AS total_supplied,
       TRY_CAST(total_borrowed_adjusted AS DECIMAL(38, 18)) AS total_borrowed,
       TRY_CAST(latest_accumulator AS DECIMAL(38, 18)) AS rate_accumulator
FROM ${daily_user_balances}
