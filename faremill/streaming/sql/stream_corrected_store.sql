SELECT pickup_month, count(*) AS n_trips, count(correction_id) AS corrected_trips,
    [avg(pickup_latitude), avg(pickup_longitude), avg(dropoff_latitude), avg(dropoff_longitude),
        avg(passenger_count), avg(distance_km)] AS means,
    CASE WHEN count(*) > 1 THEN [stddev(pickup_latitude), stddev(pickup_longitude), stddev(dropoff_latitude),
        stddev(dropoff_longitude), stddev(passenger_count), stddev(distance_km)] END AS stddevs,
    count(miss) AS "scored_trips", sqrt(avg(miss * miss)) AS rmse
FROM (SELECT DISTINCT ON (trip_id, correction_id) * FROM model_fares WHERE kind != 'request' AND age = 1) AS record
SEMI JOIN (
    SELECT trip_id, correction_id FROM measured_rides
    WHERE kind != 'request'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
) AS deciding ON deciding.trip_id = record.trip_id AND deciding.correction_id IS NOT DISTINCT FROM record.correction_id
WHERE voided IS NOT TRUE
GROUP BY pickup_month
