WITH transfers AS (
    SELECT DISTINCT * FROM ${typed_transfers} WHERE token || from_address || to_address || raw_amount IS NOT NULL
), legs AS (
    SELECT token, to_address AS holder, 1 AS incoming, units AS gained, 0::BIGNUM AS lost FROM transfers
    UNION ALL
    SELECT token, from_address, 0, 0::BIGNUM, units FROM transfers
)
SELECT token, holder, sum(incoming)::BIGINT AS transfers_in, sum(1 - incoming)::BIGINT AS transfers_out,
       TRY_CAST(sum(gained)::TEXT AS DECIMAL(38, 0)) AS received, TRY_CAST(sum(lost)::TEXT AS DECIMAL(38, 0)) AS sent,
       TRY_CAST((sum(gained) - sum(lost))::TEXT AS DECIMAL(38, 0)) AS net_change
FROM legs
GROUP BY ALL
