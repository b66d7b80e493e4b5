-- The rows after three runs at fixed times and a fourth that sees everything, without the time of each.
WITH all_events AS (FROM chain_events), all_transactions AS (FROM chain_transactions),
computed AS (
    FROM (WITH chain_events AS (FROM all_events WHERE ingested_at < '2024-09-15'),
               chain_transactions AS (FROM all_transactions WHERE ingested_at < '2024-09-15'),
               staged AS ${daily_user_balances} SELECT *, 1 AS last_run FROM ${mart_rows})
    UNION ALL
    FROM (WITH chain_events AS (FROM all_events WHERE ingested_at < '2024-09-18'),
               chain_transactions AS (FROM all_transactions WHERE ingested_at < '2024-09-18'),
               staged AS ${daily_user_balances} SELECT *, 2 FROM ${mart_rows})
    UNION ALL
    FROM (WITH chain_events AS (FROM all_events WHERE ingested_at < '2024-10-20'),
               chain_transactions AS (FROM all_transactions WHERE ingested_at < '2024-10-20'),
               staged AS ${daily_user_balances} SELECT *, 3 FROM ${mart_rows})
    UNION ALL
    FROM (WITH staged AS ${daily_user_balances} SELECT *, 4 FROM ${mart_rows})
), mergeable AS MATERIALIZED (
    SELECT *, [DATE '2024-09-15', DATE '2024-09-18', DATE '2024-10-20'][last_run] - 7 AS next_start FROM computed
    QUALIFY count(*) OVER (PARTITION BY date, "user", asset, debt_asset, last_run) = 1
), one AS (FROM mergeable WHERE last_run = 1),
two AS (FROM one UNION ALL FROM mergeable WHERE last_run = 2 AND date >= ALL (SELECT next_start FROM one)),
three AS (FROM two UNION ALL FROM mergeable WHERE last_run = 3 AND date >= ALL (SELECT next_start FROM two)),
four AS (FROM three UNION ALL FROM mergeable WHERE last_run = 4 AND date >= ALL (SELECT next_start FROM three))
SELECT * EXCLUDE next_start FROM four
QUALIFY last_run = max(last_run) OVER (PARTITION BY date, "user", asset, debt_asset)
