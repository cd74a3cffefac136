SELECT pickup_month, count(*) AS n_trips, count(*) FILTER (received_month > pickup_month) AS late_trips,
    count(DISTINCT received_month)::INT AS n_loads, sum(fare_amount) AS fare_sum, sum(distance_km) AS distance_sum
FROM (SELECT DISTINCT ON (trip_id) * FROM plausible_trips)
GROUP BY pickup_month
