SELECT decile::INT AS decile, count(*) AS n_rows, min(predicted_fare) AS min_prediction,
    max(predicted_fare) AS max_prediction, avg(predicted_fare) AS mean_prediction, avg(fare_amount) AS mean_fare,
    sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT *, 10 * (row_number() OVER (ORDER BY predicted_fare, trip_id) - 1) // count(*) OVER () + 1 AS decile
    FROM scored_trips
)
GROUP BY ALL
