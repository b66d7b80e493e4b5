FROM ${accrual_weighted_totals} WHERE coalesce(total_supplied_adjusted, total_borrowed_adjusted) IS NOT NULL
