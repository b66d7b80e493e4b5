WITH calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM token_prices),
best AS (SELECT DISTINCT ON (contract_address, day) * FROM token_prices ORDER BY price DESC, decimals DESC, symbol DESC)
SELECT newest.contract_address AS token, date, ifnull(best.symbol, newest.symbol) AS symbol,
       ifnull(best.price, newest.price) AS price, ifnull(best.decimals, newest.decimals) AS decimals,
       if(best.price IS NOT NULL, 'same_day', if(newest.price IS NOT NULL, 'newest', 'none')) AS price_source,
       ifnull(best.price, newest.price) / 10 ** ifnull(best.decimals, newest.decimals) AS unit_value
FROM ${latest_token_prices} newest
JOIN calendar ON true
LEFT JOIN best ON lower(hex(best.contract_address)) = newest.contract_address AND best.day = date
