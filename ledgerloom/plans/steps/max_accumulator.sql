SELECT date, "user", asset, asset_symbol, asset_decimals, debt_asset, debt_asset_symbol, debt_decimals,
       latest_accumulator
FROM ${balance_groups}
