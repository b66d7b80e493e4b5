-- Statistics per `column_name` of a relation named `cells`.
SELECT column_name, count(cell) AS value_count, avg(cell) AS mean, stddev_samp(cell) AS std_dev, min(cell) AS minimum,
       quantile_cont(cell, 0.25) AS q25, quantile_cont(cell, 0.5) AS q50, quantile_cont(cell, 0.75) AS q75,
       max(cell) AS maximum
FROM cells
GROUP BY column_name
