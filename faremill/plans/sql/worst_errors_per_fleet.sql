SELECT fleet_id, row_number() OVER (PARTITION BY fleet_id ORDER BY abs(miss) DESC, trip_id)::INT AS error_rank,
    trip_id, fare_amount, predicted_fare, abs(miss) AS abs_error
FROM (SELECT DISTINCT ON (trip_id) * FROM scored_trips WHERE fleet_id IS NOT NULL)
QUALIFY error_rank <= 5
