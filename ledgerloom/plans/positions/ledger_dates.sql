-- Every date from the signed ledger's first to its last.
SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM ${position_flows}
