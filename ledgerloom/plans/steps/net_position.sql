SELECT date, "user", asset, asset_symbol, asset_decimals, debt_asset, debt_asset_symbol, debt_decimals,
       (ifnull(total_supplied_adjusted, 0) - ifnull(total_borrowed_adjusted, 0))::DECIMAL(38, 18) AS net_position
FROM ${daily_user_balances}
WHERE greatest(total_supplied_adjusted, total_borrowed_adjusted, latest_accumulator) < 1e20
