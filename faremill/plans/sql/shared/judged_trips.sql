-- Every raw trip with the numbers of the cleaning rules that it breaks.
SELECT *,
    ['pickup_latitude', 'dropoff_latitude', 'pickup_longitude', 'dropoff_longitude',
        'passenger_count', 'fare_amount', 'distance_km', 'pickup_datetime'] AS rule_names,
    list_filter(range(1, 9), lambda rule: met[rule] IS NOT TRUE) AS broken
FROM (
    SELECT *, [
        pickup_latitude BETWEEN 40 AND 42, dropoff_latitude BETWEEN 40 AND 42,
        pickup_longitude BETWEEN -75 AND -72, dropoff_longitude BETWEEN -75 AND -72,
        passenger_count BETWEEN 1 AND 6, fare_amount BETWEEN 2.5 AND 200,
        distance_km BETWEEN 0.01 AND (SELECT limit_km FROM distance_limit), pickup_datetime IS NOT NULL
    ] AS met
    FROM raw_trips
)
