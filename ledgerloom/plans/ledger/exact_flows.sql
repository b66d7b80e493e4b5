-- The signed ledger with its changes as unbounded integers, numbered in event order.
SELECT *, collateral_delta::TEXT::BIGNUM AS collateral, shares_delta::TEXT::BIGNUM AS shares,
       debt_delta::TEXT::BIGNUM AS debt, nominal_delta::TEXT::BIGNUM AS nominal,
       row_number() OVER (ORDER BY block_time, transaction_hash, event_index) AS turn
FROM ${position_flows}
