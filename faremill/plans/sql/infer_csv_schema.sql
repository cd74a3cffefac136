SELECT header.file_name, header.place::INT AS position, coalesce(header.field, '') AS column_name,
    CASE
        WHEN count(line.field) = 0 THEN 'string'
        WHEN count(line.whole) = count(line.field) THEN 'bigint'
        WHEN bool_and(line.is_number) THEN 'double'
        WHEN count(line.moment) = count(line.field) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(line.field) AS filled_values,
    count(line.line_no) - count(line.field) AS empty_values
FROM field_values AS header
LEFT JOIN field_values AS line
    ON line.file_name = header.file_name AND line.width = header.width AND line.place = header.place
    AND line.line_no > 1
WHERE header.line_no = 1
GROUP BY header.file_name, header.place, header.field
