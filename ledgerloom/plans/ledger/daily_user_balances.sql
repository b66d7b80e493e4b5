SELECT * FROM ${balance_groups} WHERE coalesce(total_supplied_adjusted, total_borrowed_adjusted) IS NOT NULL
