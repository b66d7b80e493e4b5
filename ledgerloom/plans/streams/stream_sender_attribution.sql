SELECT DISTINCT event.transaction_hash, event_index, event.block_time, sent.transaction_hash IS NOT NULL AS matched,
       sender_address, if(kind = 'liquidation', keys[5], sender_address) AS "user"
FROM ${lending_log} event
LEFT JOIN ${typed_transactions} sent
  ON sent.transaction_hash = event.transaction_hash
 AND sent.ingested_at BETWEEN event.ingested_at - INTERVAL 24 HOURS AND event.ingested_at + INTERVAL 24 HOURS
