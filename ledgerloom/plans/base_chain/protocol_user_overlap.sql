WITH uses AS (
    SELECT user_address, protocol, count(*) OVER (PARTITION BY protocol) AS users
    FROM contract_calls JOIN ${protocol_listings} USING (contract_address)
    WHERE user_address IS NOT NULL
    GROUP BY user_address, protocol
)
SELECT a.protocol AS protocol_a, b.protocol AS protocol_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.user_address = b.user_address AND a.protocol < b.protocol
GROUP BY 1, 2, 3, 4
