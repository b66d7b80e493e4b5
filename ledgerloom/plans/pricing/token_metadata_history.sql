WITH kept AS (
    SELECT DISTINCT ON (contract_address, day) lower(hex(contract_address)) AS token, day, symbol, decimals
    FROM token_prices
    WHERE contract_address IS NOT NULL AND day IS NOT NULL AND symbol IS NOT NULL AND decimals IS NOT NULL
    ORDER BY price DESC, decimals DESC, symbol DESC
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY day)
              - row_number() OVER (PARTITION BY token, symbol, decimals ORDER BY day) AS run
    FROM kept
)
SELECT token, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY token ORDER BY min(day)) AS valid_to,
       symbol, decimals, count(*) AS observed_days
FROM runs
GROUP BY token, symbol, decimals, run
