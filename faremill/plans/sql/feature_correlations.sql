WITH names AS (
    SELECT unnest(range(1, 11)) AS place,
        unnest(['fare_amount', 'hour', 'am_pm', 'weekday', 'pickup_latitude', 'pickup_longitude',
            'dropoff_latitude', 'dropoff_longitude', 'passenger_count', 'distance_km']) AS name
), vectors AS (
    SELECT [fare_amount, hour, am_pm, weekday, pickup_latitude, pickup_longitude,
        dropoff_latitude, dropoff_longitude, passenger_count, distance_km] AS v
    FROM plausible_trips
)
SELECT a.name AS column_a, b.name AS column_b, count(v) AS n_rows,
    CASE WHEN min(v[a.place]) < max(v[a.place]) AND min(v[b.place]) < max(v[b.place])
        THEN corr(v[a.place], v[b.place]) END AS correlation
FROM names AS a JOIN names AS b ON a.name < b.name LEFT JOIN vectors ON true
GROUP BY a.name, b.name
