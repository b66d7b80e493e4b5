SELECT transaction_hash, event_index, is_liquidate, if(is_liquidate = 1, user_if_liquidate, sender_address) AS "user"
FROM ${lending_events} JOIN ${typed_transactions} USING (transaction_hash)
