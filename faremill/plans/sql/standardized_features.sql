SELECT trip_id, split, [hour, am_pm, weekday]::BIGINT[] AS cats,
    list_transform(
        [pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, passenger_count, distance_km],
        lambda v, i: (v - means[i]) / greatest(stddevs[i], 1e-5)
    )::FLOAT[] AS conts,
    fare_amount::FLOAT AS y
FROM clean_trips JOIN train_scaling ON train_rows > 0
