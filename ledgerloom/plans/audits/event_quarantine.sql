WITH needs AS (
    SELECT *, CASE kind WHEN 'position' THEN 5 WHEN 'liquidation' THEN 6 ELSE 3 END AS key_count,
           unnest(CASE kind WHEN 'position' THEN [1, 3, 4, 7, 9, 10]
                            WHEN 'liquidation' THEN [1, 3, 4, 7, 9, 10, 13, 14] ELSE [15] END) AS place
    FROM ${typed_log}
    WHERE is_emitter AND kind IN ('position', 'liquidation', 'accumulator')
), findings AS (
    SELECT transaction_hash, event_index, unnest([
               if(list_count(keys[1:key_count]) < key_count, 'missing_key', NULL),
               if(data[place] IS NULL, 'missing_word', NULL),
               if(octet_length(data[place]) > 32, 'long_word', NULL),
               if(padded[place] IS NOT NULL AND words[place] IS NULL, 'overflow', NULL),
               if(place IN (3, 9, 14) AND ltrim(padded[place], '0') NOT IN ('', '1'), 'bad_sign', NULL)
           ]) AS reason, kind, block_time
    FROM needs
)
SELECT DISTINCT * FROM findings WHERE reason IS NOT NULL
