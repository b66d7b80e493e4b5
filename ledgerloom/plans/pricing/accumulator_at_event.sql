SELECT DISTINCT ON (flow.transaction_hash, flow.event_index)
       flow.transaction_hash, flow.event_index, flow.pool_address, debt_token, nominal_delta,
       last_rate_accumulator AS accumulator, earlier.block_time AS accumulator_time,
       nominal_delta * ifnull(last_rate_accumulator, 1) AS accrued_delta
FROM ${position_flows} flow
LEFT JOIN ${usable_updates} earlier
  ON earlier.pool_address = flow.pool_address AND asset = debt_token
 AND (earlier.block_time, earlier.transaction_hash, earlier.event_index)
   < (flow.block_time, flow.transaction_hash, flow.event_index)
WHERE nominal_delta != 0
ORDER BY turn DESC
