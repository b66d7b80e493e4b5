SELECT transaction_hash, event_index, bad_debt FROM ${lending_events}
