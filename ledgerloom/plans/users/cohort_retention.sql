WITH visits AS (
    SELECT DISTINCT "user", date_trunc('week', date)::DATE AS week, min(week) OVER (PARTITION BY "user") AS cohort_week
    FROM ${position_flows} WHERE is_liquidate = 0
), calendar AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS monday FROM visits)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT "user") AS cohort_size,
       count(*) FILTER (week = monday) AS active_users, active_users / cohort_size AS retention
FROM visits JOIN calendar ON monday >= cohort_week
GROUP BY cohort_week, monday
