SELECT transaction_hash, event_index, sender_address
FROM ${lending_events} JOIN ${typed_transactions} USING (transaction_hash)
