SELECT 'train' AS table_name, count(*) AS n_rows, avg(distance_km) AS mean_distance_km, 1 AS attempt
FROM clean_trips WHERE split = 'train'
UNION ALL SELECT 'valid', count(*), avg(distance_km), 1 FROM clean_trips WHERE split = 'valid'
UNION ALL SELECT 'stats', 1, means[6], 2 FROM train_scaling
