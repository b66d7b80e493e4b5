SELECT date, "user", asset, asset_symbol, asset_decimals, debt_asset, debt_asset_symbol, debt_decimals,
       raw_amount_deposit, adjusted_amount_deposit, raw_amount_borrowed, adjusted_amount_borrowed
FROM ${balance_groups}
