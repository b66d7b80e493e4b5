WITH lots AS (
    SELECT *, abs(nominal_delta)::TEXT::BIGNUM AS units, sum(units) OVER (
               PARTITION BY "user", pool_address, collateral_token, debt_token, sign(nominal_delta) ORDER BY turn
           ) AS stop
    FROM ${exact_flows}
)
SELECT lent.transaction_hash AS borrow_hash, lent.event_index AS borrow_index,
       paid.transaction_hash AS repay_hash, paid.event_index AS repay_index, "user", pool_address, collateral_token,
       debt_token,
       (least(lent.stop, paid.stop) - greatest(lent.stop - lent.units, paid.stop - paid.units))::TEXT::DECIMAL(38, 0)
           AS matched_nominal,
       trunc(epoch(paid.block_time - lent.block_time))::BIGINT AS held_seconds
FROM lots lent JOIN lots paid USING ("user", pool_address, collateral_token, debt_token)
WHERE lent.nominal_delta > 0 AND paid.nominal_delta < 0
  AND least(lent.stop, paid.stop) > greatest(lent.stop - lent.units, paid.stop - paid.units)
