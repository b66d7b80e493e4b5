-- The events of a relation named `chosen`, with their arrays as text.
SELECT transaction_hash, event_index, block_time, from_address,
       if(keys = [], '', array_to_string([ifnull(key, 'null') FOR key IN keys], ',')) AS keys,
       if(data = [], '', array_to_string([ifnull(lower(hex(word)), 'null') FOR word IN data], ',')) AS data, ingested_at
FROM chosen
