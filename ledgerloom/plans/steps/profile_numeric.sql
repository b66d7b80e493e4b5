WITH cells AS (
    SELECT unnest(['amount_deposited', 'collateral_is_negative', 'collateral_shares_delta',
                   'amount_borrowed', 'debt_is_negative', 'nominal_debt_delta']) AS column_name,
           unnest([words[1], words[3], words[4], words[7], words[9], words[10]])::DOUBLE AS cell
    FROM (SELECT 1) LEFT JOIN ${lending_log} ON true
)
FROM ${cell_statistics}
