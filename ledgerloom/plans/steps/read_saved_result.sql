SELECT date, asset, count(DISTINCT "user") AS users, count(*) AS balance_rows FROM ${daily_user_balances} GROUP BY ALL
