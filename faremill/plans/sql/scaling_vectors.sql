SELECT
    ['pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude',
        'passenger_count', 'distance_km'] AS features,
    means::FLOAT[] AS means,
    list_transform(stddevs, lambda stddev: greatest(stddev, 1e-5))::FLOAT[] AS divisors
FROM train_scaling
