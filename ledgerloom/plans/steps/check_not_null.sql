SELECT unnest(['pool_address', 'collateral_token', 'debt_token', 'user_if_liquidate']) AS column_name,
       count(*) AS checked_rows,
       count(*) - unnest([count(pool_address), count(collateral_token), count(debt_token), count(user_if_liquidate)])
           AS failures
FROM ${lending_events}
