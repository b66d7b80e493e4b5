SELECT date_trunc('month', block_time)::DATE AS month, sender_address, count(*) AS transactions
FROM ${typed_transactions}
GROUP BY ALL
