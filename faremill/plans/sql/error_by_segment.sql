SELECT dimension, segment::INT AS segment, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, avg(loss) AS smooth_l1
FROM (
    SELECT miss, loss, unnest(['hour', 'am_pm', 'weekday', 'passenger_count', 'distance_km', 'all']) AS dimension,
        unnest([hour, am_pm, weekday, passenger_count, least(floor(distance_km), 20), 0]) AS segment
    FROM scored_trips
)
GROUP BY ALL
