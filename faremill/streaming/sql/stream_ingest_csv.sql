SELECT file_name, count(*) FILTER (status = 'ok') AS ok_rows, count(*) FILTER (status = 'malformed') AS malformed_rows,
    sum(fare_amount) AS fare_sum, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM parsed_lines
GROUP BY file_name
