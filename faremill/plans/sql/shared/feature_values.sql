-- One row per continuous feature of every plausible trip and request.
SELECT kind, received_month, requested_at,
    unnest(['pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude',
        'passenger_count', 'distance_km']) AS feature,
    unnest([pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
        passenger_count, distance_km]) AS value
FROM measured_rides
WHERE sound_route AND (kind = 'request' OR kind = 'trip' AND sound_fare)
