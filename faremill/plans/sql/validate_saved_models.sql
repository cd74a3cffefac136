WITH held_out AS (
    SELECT * FROM model_fares
    WHERE kind = 'trip' AND split = 'valid' AND distance_km <= (SELECT limit_km FROM distance_limit)
), scores AS (
    SELECT model_id, count(miss) AS scored_rows, count(trip_id) - count(miss) AS unscored_rows,
        sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(loss) AS smooth_l1
    FROM fare_models LEFT JOIN held_out USING (model_id)
    GROUP BY model_id
)
SELECT *, CASE WHEN scored_rows > 0 THEN row_number() OVER (ORDER BY rmse NULLS LAST, model_id)::INT END AS rmse_rank
FROM scores
