-- The mart's columns, but for the load time, from a relation named `staged`.
SELECT date, "user", asset, asset_symbol,
       total_supplied_adjusted AS total_supplied, total_borrowed_adjusted AS total_borrowed,
       latest_accumulator AS rate_accumulator, debt_asset, debt_asset_symbol,
       raw_amount_deposit / 10 ** asset_decimals AS amount_deposited,
       raw_amount_borrowed / 10 ** ifnull(debt_decimals, 18) AS amount_borrowed,
       ifnull(total_supplied_adjusted, 0) - ifnull(total_borrowed_adjusted, 0) AS net_position
FROM staged
WHERE greatest(total_supplied_adjusted, total_borrowed_adjusted, latest_accumulator) < 1e20
