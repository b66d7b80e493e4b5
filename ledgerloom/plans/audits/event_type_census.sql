WITH events AS (
    SELECT DISTINCT transaction_hash, event_index, block_time, from_address, keys[1] AS selector, kind, is_emitter,
           ifnull(len(keys), 0)::INT AS key_count, ifnull(len(data), 0)::INT AS word_count
    FROM ${typed_log}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY from_address, selector, key_count, word_count) AS alike FROM events
)
SELECT from_address, selector, kind, is_emitter, count(*) AS events, count(DISTINCT transaction_hash) AS transactions,
       min(block_time) AS first_seen, max(block_time) AS last_seen, count(DISTINCT (key_count, word_count)) AS shapes,
       first(key_count ORDER BY alike DESC, key_count, word_count) AS usual_keys,
       first(word_count ORDER BY alike DESC, key_count, word_count) AS usual_words
FROM counted
GROUP BY ALL
