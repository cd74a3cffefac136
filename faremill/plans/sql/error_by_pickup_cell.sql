SELECT floor(pickup_latitude * 100)::INT AS cell_lat, floor(pickup_longitude * 100)::INT AS cell_lon,
    count(*) AS n_rows, avg(miss) AS bias, sqrt(avg(miss * miss)) AS rmse,
    list_sort(list(abs(miss)))[(count(*) + 1) // 2] AS median_abs_error,
    list_sort(list(abs(miss)))[(9 * count(*) + 9) // 10] AS p90_abs_error
FROM scored_trips
GROUP BY cell_lat, cell_lon
