WITH held_out AS (
    SELECT valid_percent, trip_id, count(*) AS copies, sum(miss * miss) AS squares
    FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS valid_percent FROM scored_trips)
    WHERE distance_km <= (SELECT limit_km FROM distance_limit)
        AND ('0x' || md5(trip_id::VARCHAR)[:8])::BIGINT / 2 ** 32 >= (100 - valid_percent) / 100
    GROUP BY ALL
)
SELECT valid_percent, sum(copies)::BIGINT AS valid_rows, count(*) AS valid_trips, sqrt(min(mse)) AS rmse,
    stddev_samp(squares - copies * mse) * sqrt(valid_trips) / valid_rows / nullif(2 * rmse, 0) AS rmse_stderr
FROM (
    SELECT *, sum(squares) OVER (PARTITION BY valid_percent) / sum(copies) OVER (PARTITION BY valid_percent) AS mse
    FROM held_out
)
GROUP BY valid_percent
