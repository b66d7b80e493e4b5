-- The daily balances from what had arrived by the first publication.
WITH early_events AS (FROM chain_events WHERE ingested_at < TIMESTAMP '2024-09-15 12:00:00'),
     early_transactions AS (FROM chain_transactions WHERE ingested_at < TIMESTAMP '2024-09-15 12:00:00')
FROM (
    WITH chain_events AS (FROM early_events), chain_transactions AS (FROM early_transactions)
    FROM ${daily_user_balances}
)
