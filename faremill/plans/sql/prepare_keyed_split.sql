SELECT trip_id, split, fare_amount, hour, am_pm, weekday,
    pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, passenger_count, distance_km
FROM clean_trips
