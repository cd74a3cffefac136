WITH lined AS (
    SELECT trip_id, split, fare_amount,
        [floor(degrees * 100) FOR degrees IN [pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude]]
            AS route,
        avg(fare_amount) FILTER (split = 'train') OVER ()
            + coalesce(nullif(regr_slope(fare_amount, distance_km) FILTER (split = 'train') OVER (), 'nan'), 0)
            * (distance_km - avg(distance_km) FILTER (split = 'train') OVER ()) AS line_fare
    FROM clean_trips
), routes AS (
    SELECT route, count(*) AS route_rows, sum(fare_amount - line_fare) / (count(*) + 5) AS surcharge
    FROM lined
    WHERE split = 'train'
    GROUP BY route
)
SELECT trip_id, fare_amount, coalesce(route_rows, 0) AS route_rows,
    line_fare + coalesce(surcharge, 0) AS predicted_fare,
    sqrt(avg((predicted_fare - fare_amount) ** 2) OVER ()) AS rmse
FROM lined LEFT JOIN routes USING (route)
WHERE split = 'valid' AND line_fare IS NOT NULL
