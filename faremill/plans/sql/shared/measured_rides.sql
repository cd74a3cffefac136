-- Trips, requests and corrections with their features, and whether their route and fare are plausible.
SELECT *,
    coalesce(
        pickup_datetime IS NOT NULL
        AND pickup_latitude BETWEEN 40 AND 42 AND dropoff_latitude BETWEEN 40 AND 42
        AND pickup_longitude BETWEEN -75 AND -72 AND dropoff_longitude BETWEEN -75 AND -72
        AND passenger_count BETWEEN 1 AND 6 AND distance_km >= 0.01, false) AS sound_route,
    coalesce(fare_amount BETWEEN 2.5 AND 200, false) AS sound_fare
FROM (
    SELECT *,
        CASE WHEN isfinite(pickup_latitude) AND isfinite(pickup_longitude)
            AND isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)
        THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
            sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
            + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
            * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2))))
        END AS distance_km,
        pickup_datetime - INTERVAL 4 HOUR AS local_time,
        hour(local_time)::INT AS hour,
        CASE WHEN hour(local_time) < 12 THEN 0 ELSE 1 END AS am_pm,
        dayofweek(local_time)::INT AS weekday,
        strftime(pickup_datetime, '%Y-%m') AS pickup_month,
        strftime(received_at, '%Y-%m') AS received_month,
        CASE WHEN ('0x' || md5(trip_id::VARCHAR)[:8])::BIGINT / 2 ** 32 < 0.95 THEN 'train' ELSE 'valid' END AS split
    FROM (
        SELECT 'trip' AS kind, * FROM trips
        UNION ALL BY NAME SELECT DISTINCT 'request' AS kind, * FROM fare_requests
        UNION ALL BY NAME SELECT DISTINCT 'correction' AS kind, * FROM trip_corrections
    )
)
