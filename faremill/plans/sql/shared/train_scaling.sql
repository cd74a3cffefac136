SELECT count(*) AS train_rows,
    [avg(pickup_latitude), avg(pickup_longitude), avg(dropoff_latitude), avg(dropoff_longitude),
        avg(passenger_count), avg(distance_km)] AS means,
    [stddev(pickup_latitude), stddev(pickup_longitude), stddev(dropoff_latitude), stddev(dropoff_longitude),
        stddev(passenger_count), stddev(distance_km)] AS stddevs
FROM clean_trips
WHERE split = 'train'
