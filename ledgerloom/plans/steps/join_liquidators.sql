SELECT transaction_hash, event_index, liquidators.liquidator
FROM ${lending_events} LEFT JOIN ${transaction_liquidators} liquidators USING (transaction_hash)
