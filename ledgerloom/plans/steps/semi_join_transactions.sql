FROM ${typed_transactions} SEMI JOIN ${lending_events} USING (transaction_hash)
