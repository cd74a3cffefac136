SELECT load_month, feature, count(*) AS n_rows, avg(value) AS mean, stddev(value) AS stddev,
    greatest(stddev(value), 1e-5) AS divisor
FROM (SELECT DISTINCT received_month AS load_month FROM plausible_trips)
JOIN feature_values ON received_month <= load_month
GROUP BY load_month, feature
