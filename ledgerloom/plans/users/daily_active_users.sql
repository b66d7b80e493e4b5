WITH visits AS (
    SELECT DISTINCT "user", date AS visit, min(date) OVER (PARTITION BY "user") AS first_visit
    FROM ${position_flows} WHERE is_liquidate = 0
), calendar AS (SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS date FROM visits)
SELECT date, count(DISTINCT "user") FILTER (visit = date) AS active_users,
       count(DISTINCT "user") FILTER (first_visit = date) AS new_users,
       count(DISTINCT "user") FILTER (visit > date - 7) AS active_7d,
       count(DISTINCT "user") FILTER (visit > date - 30) AS active_30d, count(DISTINCT "user") AS users_to_date
FROM calendar JOIN visits ON visit <= date
GROUP BY date
