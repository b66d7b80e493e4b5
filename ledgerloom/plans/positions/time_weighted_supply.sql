WITH flows AS ${exact_flows},
spells AS (
    SELECT collateral_token, "user", (sum(collateral) OVER history)::TEXT::DOUBLE AS balance, block_time AS since,
           lead(block_time, 1, TIMESTAMP '9999-01-01') OVER history AS until
    FROM flows
    WINDOW history AS (PARTITION BY collateral_token, "user" ORDER BY turn)
), months AS (
    SELECT opens, opens + INTERVAL 1 MONTH AS closes
    FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS opens
    FROM flows)
), averages AS (
    SELECT opens::DATE AS month, collateral_token, "user",
           sum(balance * epoch(least(until, closes) - greatest(since, opens)) / epoch(closes - opens))
               AS average_balance
    FROM spells JOIN months ON since < closes AND until > opens
    WHERE balance > 0 AND until > since
    GROUP BY ALL
)
SELECT *, average_balance / sum(average_balance) OVER (PARTITION BY month, collateral_token) AS share FROM averages
