SELECT coalesce(trip.weekday, -1) AS weekday, coalesce(trip.hour, -1) AS hour, count(*) AS n_rows,
    avg(fare_amount) AS mean_fare, list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS median_fare,
    avg(distance_km) AS mean_distance_km, sum(fare_amount) / sum(distance_km) AS fare_per_km
FROM plausible_trips AS trip
GROUP BY CUBE (trip.weekday, trip.hour)
HAVING count(*) > 0
