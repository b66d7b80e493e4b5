WITH payments AS (
    SELECT DISTINCT * FROM ${typed_transfers}
    WHERE COLUMNS(*) IS NOT NULL AND raw_amount > 0 AND from_address != to_address
      AND repeat('0', 40) NOT IN (from_address, to_address)
)
SELECT sent.evt_tx_hash, sent.evt_index, sent.token, sent.from_address, sent.to_address, sent.evt_block_time AS sent_at,
       sent.raw_amount, min(back.evt_block_time) AS returned_at,
       first(back.raw_amount ORDER BY back.evt_block_time, back.raw_amount DESC) AS returned_amount
FROM payments sent
JOIN payments back ON back.token = sent.token AND back.from_address = sent.to_address
  AND back.to_address = sent.from_address
WHERE back.evt_block_time > sent.evt_block_time AND back.evt_block_time <= sent.evt_block_time + INTERVAL 24 HOURS
GROUP BY ALL
