SELECT DISTINCT quote.request_id, trip_id, predicted_fare AS quoted_fare, fare_amount,
    date_sub('second', quote.requested_at, pickup_datetime) AS wait_seconds
FROM quoted_requests AS quote JOIN plausible_trips USING (trip_id)
WHERE status = 'ok' AND pickup_datetime BETWEEN quote.requested_at AND quote.requested_at + INTERVAL 3600 SECOND
