WITH gains AS (
    SELECT new.pickup_month, new.miss AS new_miss, old.miss AS old_miss, abs(old.miss) - abs(new.miss) AS gain
    FROM scored_trips AS new
    JOIN (SELECT DISTINCT ON (trip_id) * FROM model_fares WHERE kind = 'trip' AND age = 2) AS old USING (trip_id)
    WHERE old.miss IS NOT NULL
)
SELECT pickup_month, count(*) AS n_rows, sqrt(avg(new_miss ** 2)) AS new_rmse, sqrt(avg(old_miss ** 2)) AS old_rmse,
    count(*) FILTER (gain > 0.01) AS new_wins, count(*) FILTER (gain < -0.01) AS old_wins,
    avg(gain) AS mean_gain, stddev(gain) / sqrt(count(*)) AS gain_stderr
FROM gains
GROUP BY pickup_month
