WITH cut AS (
    SELECT pickup_datetime FROM plausible_trips
    QUALIFY row_number() OVER (ORDER BY pickup_datetime) = (95 * count(*) OVER () + 99) // 100
), sides AS (
    SELECT *, unnest(['keyed', 'chronological']) AS split_method,
        unnest([split = 'train', pickup_datetime < (SELECT * FROM cut)]) AS is_train
    FROM plausible_trips
), cells AS (
    SELECT split_method, is_train, unnest(range(1, 8)) AS place,
        unnest([fare_amount, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
            passenger_count, round(distance_km, 6)]) AS value
    FROM sides
), gaps AS (
    SELECT *, sum(is_train::INT) OVER up_to / nullif(sum(is_train::INT) OVER whole, 0)
        - sum((NOT is_train)::INT) OVER up_to / nullif(sum((NOT is_train)::INT) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY split_method, place), up_to AS (PARTITION BY split_method, place ORDER BY value)
), names AS (
    SELECT split_method, unnest(range(1, 8)) AS place,
        unnest(['fare_amount', 'pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude',
            'passenger_count', 'distance_km']) AS column_name
    FROM (SELECT unnest(['keyed', 'chronological']) AS split_method)
)
SELECT split_method, column_name,
    count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS valid_rows,
    avg(value) FILTER (is_train) AS train_mean, avg(value) FILTER (NOT is_train) AS valid_mean,
    max(abs(gap)) AS ks_distance
FROM names LEFT JOIN gaps USING (split_method, place)
GROUP BY split_method, column_name
