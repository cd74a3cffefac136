SELECT train_rows,
    means[1] AS pickup_latitude_mean, means[2] AS pickup_longitude_mean,
    means[3] AS dropoff_latitude_mean, means[4] AS dropoff_longitude_mean,
    means[5] AS passenger_count_mean, means[6] AS distance_km_mean,
    stddevs[1] AS pickup_latitude_stddev, stddevs[2] AS pickup_longitude_stddev,
    stddevs[3] AS dropoff_latitude_stddev, stddevs[4] AS dropoff_longitude_stddev,
    stddevs[5] AS passenger_count_stddev, stddevs[6] AS distance_km_stddev
FROM train_scaling
