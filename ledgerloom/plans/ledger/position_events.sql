SELECT date, block_time, * EXCLUDE (date, block_time, event_index, is_liquidate, liquidator, has_valid_sign),
       (transaction_hash IN ${leverage_transactions})::INT AS is_multiply, is_liquidate
FROM ${lending_events}
