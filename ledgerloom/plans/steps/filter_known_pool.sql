SELECT * EXCLUDE (pool_owner) FROM ${join_pool} WHERE pool IS NOT NULL
