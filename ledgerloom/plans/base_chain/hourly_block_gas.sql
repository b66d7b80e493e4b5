WITH blocks AS (
    SELECT *, date_trunc('hour', block_timestamp) AS hour_start,
           count(miner) OVER (PARTITION BY hour_start, miner) AS mined
    FROM (SELECT DISTINCT * FROM ${typed_blocks})
    WHERE block_timestamp IS NOT NULL AND gas_used IS NOT NULL AND gas_limit > 0
)
SELECT hour_start, count(*) AS blocks, sum(gas_used)::BIGINT AS gas_used, sum(gas_used) / sum(gas_limit) AS utilization,
       sum(sum(gas_used)) OVER last_day / sum(sum(gas_limit)) OVER last_day AS utilization_24h,
       first(miner ORDER BY mined DESC, miner) AS top_miner, max(mined) AS top_miner_blocks
FROM blocks
GROUP BY hour_start
WINDOW last_day AS (ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
