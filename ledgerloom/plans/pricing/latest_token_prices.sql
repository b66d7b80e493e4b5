SELECT DISTINCT ON (token_prices.contract_address) * REPLACE (lower(hex(contract_address)) AS contract_address)
FROM token_prices
WHERE contract_address IS NOT NULL
ORDER BY day DESC, price DESC, decimals DESC, symbol DESC
