-- Every log row with its kind, its keys as hex and its words as padded hex (`padded`) and as numbers (`words`).
SELECT *, list_transform(padded, lambda word:
           CASE WHEN word < lpad(hex(100000000000000000000000000000000000000::HUGEINT), 64, '0')
                THEN ('0x' || word[33:])::HUGEINT::DECIMAL(38, 0) END) AS words
FROM (
    SELECT lower(hex(transaction_hash)) AS transaction_hash, event_index, block_time, block_time::DATE AS date,
           ingested_at, lower(hex(from_address)) AS from_address, kind, data,
           from_address IN (SELECT word FROM event_registry WHERE kind = 'emitter') AS is_emitter,
           list_transform(keys, lambda key: lower(hex(key))) AS keys,
           list_transform(data, lambda item: CASE WHEN octet_length(item) <= 32 THEN lpad(hex(item), 64, '0') END)
               AS padded
    FROM chain_events LEFT JOIN event_registry ON chain_events.keys[1] = word
)
