SELECT now.date, now."user", now.asset, now.asset_symbol, now.asset_decimals,
       now.debt_asset, now.debt_asset_symbol, now.debt_decimals, if(was.date IS NULL, 'added', 'changed') AS change,
       was.raw_amount_deposit AS old_deposit, now.raw_amount_deposit AS new_deposit,
       was.raw_amount_borrowed AS old_borrowed, now.raw_amount_borrowed AS new_borrowed,
       was.latest_accumulator AS old_accumulator, now.latest_accumulator AS new_accumulator
FROM ${daily_user_balances} now
LEFT JOIN ${published_balances} was
  ON (now.date, now."user", now.asset, now.asset_symbol, now.asset_decimals)
     IS NOT DISTINCT FROM (was.date, was."user", was.asset, was.asset_symbol, was.asset_decimals)
 AND (now.debt_asset, now.debt_asset_symbol, now.debt_decimals)
     IS NOT DISTINCT FROM (was.debt_asset, was.debt_asset_symbol, was.debt_decimals)
WHERE now.date < DATE '2024-09-15'
  AND (was.date IS NULL OR old_deposit IS DISTINCT FROM new_deposit OR old_borrowed IS DISTINCT FROM new_borrowed
       OR old_accumulator IS DISTINCT FROM new_accumulator)
