SELECT transaction_hash, event_index, count(*) AS row_count FROM ${typed_log} GROUP BY ALL HAVING row_count > 1
