SELECT transaction_hash, event_index, date, is_liquidate FROM ${lending_events}
