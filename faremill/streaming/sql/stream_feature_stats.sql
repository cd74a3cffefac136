SELECT feature, count(*) AS n_rows, avg(value) AS mean, stddev(value) AS stddev,
    min(value) AS min_value, max(value) AS max_value
FROM feature_values
WHERE kind = 'trip'
GROUP BY feature
