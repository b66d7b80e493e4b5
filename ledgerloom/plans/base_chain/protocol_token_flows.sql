WITH callers AS (
    SELECT DISTINCT lower(hex(tx_hash)) AS evt_tx_hash, lower(hex(user_address)) AS caller, protocol
    FROM contract_calls JOIN ${protocol_listings} USING (contract_address)
)
SELECT protocol, token, count(DISTINCT evt_tx_hash) AS transactions, count(DISTINCT caller) AS users,
       TRY_CAST(sum(if(caller = from_address, units, 0::BIGNUM))::TEXT AS DECIMAL(38, 0)) AS paid_in,
       TRY_CAST(sum(if(caller = to_address, units, 0::BIGNUM))::TEXT AS DECIMAL(38, 0)) AS taken_out
FROM callers JOIN (SELECT DISTINCT * FROM ${typed_transfers}) USING (evt_tx_hash)
WHERE token IS NOT NULL AND raw_amount IS NOT NULL AND caller IN (from_address, to_address)
GROUP BY ALL
