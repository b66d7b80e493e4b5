SELECT date, token, count(*) AS transfers, count(DISTINCT from_address) AS senders,
       count(DISTINCT to_address) AS recipients,
       TRY_CAST(sum(units)::TEXT AS DECIMAL(38, 0)) AS raw_volume,
       TRY_CAST(sum(if(from_address = repeat('0', 40), units, 0::BIGNUM))::TEXT AS DECIMAL(38, 0)) AS minted,
       TRY_CAST(sum(if(to_address = repeat('0', 40), units, 0::BIGNUM))::TEXT AS DECIMAL(38, 0)) AS burned,
       raw_volume * any_value(unit_value) AS volume_value
FROM (SELECT DISTINCT * FROM ${typed_transfers}) LEFT JOIN ${token_day_quotes} USING (token, date)
WHERE date IS NOT NULL AND token IS NOT NULL
GROUP BY date, token
