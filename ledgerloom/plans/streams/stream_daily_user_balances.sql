FROM ${daily_user_balances}
