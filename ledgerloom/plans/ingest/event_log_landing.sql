SELECT block_time::DATE AS date, count(*) AS events, count(DISTINCT transaction_hash) AS transactions,
       count(*) FILTER (ingested_at > block_time + INTERVAL 24 HOURS) AS late_events,
       sum(ifnull(len(data), 0))::BIGINT AS payload_words, max(ingested_at) AS last_ingested_at
FROM (SELECT DISTINCT * FROM chain_events)
GROUP BY ALL
