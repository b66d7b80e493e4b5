-- Every balance group, with each ledger row really repeated for each accumulator update.
WITH repeated AS (
    SELECT entry.*, last_rate_accumulator AS accumulator, ifnull(last_rate_accumulator, 1) AS growth
    FROM ${counted_entries} entry
    LEFT JOIN (SELECT *, asset AS collateral_token FROM ${rate_accumulator_events})
        USING (date, pool_address, collateral_token)
)
SELECT date, "user", collateral_token AS asset, collateral_token_symbol AS asset_symbol,
       collateral_token_decimals AS asset_decimals, sum(growth * collateral_shares_delta) AS total_supplied_adjusted,
       TRY_CAST(sum(amount_deposited::TEXT::BIGNUM)::TEXT AS DECIMAL(38, 0)) AS raw_amount_deposit,
       sum(amount_deposited_adjusted) AS adjusted_amount_deposit, max(accumulator) AS latest_accumulator,
       debt_token AS debt_asset, debt_token_symbol AS debt_asset_symbol, debt_token_decimals AS debt_decimals,
       sum(growth * nominal_debt_delta) AS total_borrowed_adjusted,
       TRY_CAST(sum(amount_borrowed::TEXT::BIGNUM)::TEXT AS DECIMAL(38, 0)) AS raw_amount_borrowed,
       sum(amount_borrowed_adjusted) AS adjusted_amount_borrowed
FROM repeated
GROUP BY ALL
