SELECT window_start, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT miss, pickup_datetime::DATE - unnest(range(7))::INT AS window_start FROM scored_trips)
GROUP BY window_start
