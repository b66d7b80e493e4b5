SELECT transaction_hash, event_index, (transaction_hash IN ${leverage_transactions})::INT AS is_multiply
FROM ${lending_events}
