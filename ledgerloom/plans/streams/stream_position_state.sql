SELECT "user", pool_address, collateral_token, debt_token, count(*) AS events,
       sum(is_liquidate)::BIGINT AS liquidations,
       TRY_CAST(sum(shares)::TEXT AS DECIMAL(38, 0)) AS shares_balance,
       TRY_CAST(sum(nominal)::TEXT AS DECIMAL(38, 0)) AS nominal_balance,
       min(block_time) AS opened_at, max(block_time) AS last_event_at,
       max_by(transaction_hash, turn) AS last_transaction
FROM ${exact_flows}
GROUP BY ALL
