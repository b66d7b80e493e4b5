SELECT transaction_hash FROM ${typed_log} WHERE kind IN ('lever_up', 'lever_down') GROUP BY ALL
