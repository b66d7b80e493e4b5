WITH settled AS (
    SELECT DISTINCT * FROM contract_calls WHERE tx_hash IS NOT NULL
    QUALIFY block_time = max(block_time) OVER (PARTITION BY tx_hash)
), calls AS (
    SELECT *, block_time::DATE AS date, gas_used::HUGEINT * gas_price / 1e18 AS fee,
           min(date) OVER (PARTITION BY protocol, user_address) AS first_date
    FROM settled JOIN ${protocol_listings} USING (contract_address)
)
SELECT date, protocol, count(*) AS calls, count(DISTINCT user_address) AS users,
       count(DISTINCT user_address) FILTER (date = first_date) AS new_users,
       ifnull(sum(value_wei / 1e18), 0) AS eth_value,
       ifnull(sum(fee), 0) AS fee_eth, median(fee) AS median_fee_eth
FROM calls
GROUP BY ALL
