SELECT date, "user", asset, asset_symbol, asset_decimals, debt_asset, debt_asset_symbol, debt_decimals,
       total_supplied_adjusted, total_borrowed_adjusted
FROM ${balance_groups}
