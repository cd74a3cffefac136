WITH margins AS (
    SELECT least(floor(distance_km), 20) AS kilometres,
        list_sort(list(-miss))[(5 * count(*) + 99) // 100] AS below,
        list_sort(list(-miss))[(95 * count(*) + 99) // 100] AS above
    FROM scored_trips
    GROUP BY kilometres
)
SELECT request_id, predicted_fare,
    CASE WHEN below IS NOT NULL THEN list_median([2.5, predicted_fare + below, 200]) END AS low_fare,
    CASE WHEN above IS NOT NULL THEN list_median([2.5, predicted_fare + above, 200]) END AS high_fare
FROM model_fares LEFT JOIN margins ON kilometres = least(floor(distance_km), 20)
WHERE kind = 'request' AND age = 1 AND predicted_fare IS NOT NULL
