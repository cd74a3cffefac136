SELECT trip_id, correction_id, pickup_datetime, fare_amount, hour, am_pm, weekday,
    pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, passenger_count, distance_km
FROM (
    SELECT * FROM measured_rides
    WHERE kind != 'request'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
)
WHERE voided IS NOT TRUE AND sound_route AND sound_fare
