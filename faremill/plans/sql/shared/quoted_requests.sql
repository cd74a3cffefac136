SELECT request_id, request.requested_at, request.trip_id, used_model_id, predicted_fare,
    CASE
        WHEN known.model_id IS NULL THEN 'unknown_model'
        WHEN NOT request.sound_route THEN 'bad_input'
        WHEN predicted_fare IS NULL THEN 'unseen_category'
        ELSE 'ok'
    END AS status
FROM (
    SELECT *, coalesce(model_id, (SELECT model_id FROM model_ages WHERE age = 1)) AS used_model_id
    FROM measured_rides
    WHERE kind = 'request'
) AS request
LEFT JOIN fare_models AS known ON known.model_id = used_model_id
LEFT JOIN (SELECT * FROM model_fares WHERE kind = 'request') USING (request_id)
