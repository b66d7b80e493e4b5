WITH known AS (
    SELECT DISTINCT ON (contract_address, day) lower(hex(contract_address)) AS token, day, price, decimals
    FROM token_prices
    WHERE price IS NOT NULL AND decimals IS NOT NULL AND day IS NOT NULL
    ORDER BY price DESC, decimals DESC
)
SELECT transaction_hash, event_index, date,
       collateral_token, collateral.day AS collateral_price_day,
       collateral_delta / 10 ** collateral.decimals * collateral.price AS collateral_value,
       debt_token, debt.day AS debt_price_day, debt_delta / 10 ** debt.decimals * debt.price AS debt_value
FROM ${position_flows}
ASOF LEFT JOIN known collateral ON collateral.token = collateral_token AND date >= collateral.day
ASOF LEFT JOIN known debt ON debt.token = debt_token AND date >= debt.day
