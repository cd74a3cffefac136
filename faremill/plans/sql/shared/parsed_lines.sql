SELECT file_name, line_no, coalesce(status, 'malformed') AS status, ok.* EXCLUDE (file_name, line_no, status)
FROM trip_lines
LEFT JOIN (
    SELECT file_name, line_no, 'ok' AS status,
        max(whole) FILTER (place = 1) AS trip_id,
        max(number) FILTER (place = 2) AS fare_amount,
        max(moment) FILTER (place = 3) AS pickup_datetime,
        max(number) FILTER (place = 4) AS pickup_longitude,
        max(number) FILTER (place = 5) AS pickup_latitude,
        max(number) FILTER (place = 6) AS dropoff_longitude,
        max(number) FILTER (place = 7) AS dropoff_latitude,
        max(try_cast(whole AS INT)) FILTER (place = 8) AS passenger_count,
        max(field) FILTER (place = 9) AS remark
    FROM field_values
    WHERE width = 9
    GROUP BY file_name, line_no
    HAVING bool_and(field IS NULL OR CASE place
        WHEN 1 THEN whole IS NOT NULL
        WHEN 3 THEN moment IS NOT NULL
        WHEN 8 THEN try_cast(whole AS INT) IS NOT NULL
        WHEN 9 THEN true
        ELSE number IS NOT NULL END)
) AS ok USING (file_name, line_no)
WHERE line_no > 1 AND line_text != ''
