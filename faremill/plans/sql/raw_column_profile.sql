WITH names AS (
    SELECT unnest(['fare_amount', 'pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude',
        'passenger_count']) AS column_name, unnest(range(1, 7)) AS place
), cells AS (
    SELECT unnest([fare_amount, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
        passenger_count]) AS raw, unnest(range(1, 7)) AS place
    FROM trips
)
SELECT column_name, count(cell.place) - count(raw) AS null_rows, count(raw) - count(value) AS nonfinite_rows,
    count(value) AS finite_rows, count(*) FILTER (value = 0) AS zero_rows, count(DISTINCT value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean, stddev(value) AS stddev
FROM names
LEFT JOIN (SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value FROM cells) AS cell USING (place)
GROUP BY column_name
