WITH split_rides AS (
    SELECT file_name, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) END AS fields
    FROM ride_lines
), data_lines AS (
    SELECT header.fields AS names, line.fields,
        coalesce(line.line_text != header.line_text AND len(line.fields) = len(header.fields), false) AS ok
    FROM split_rides AS line JOIN split_rides AS header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1 AND line.line_text != ''
), measured AS (
    SELECT lower(name) AS column_name, count(*) AS filled, avg(try_cast(field AS DOUBLE)) AS mean,
        CASE
            WHEN bool_and(regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(field, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d UTC|T\d\d:\d\d:\d\dZ)')
                AND try_strptime(replace(field[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'timestamp'
        END AS kind
    FROM (SELECT unnest(names) AS name, unnest(fields) AS field FROM data_lines WHERE ok)
    WHERE field IS NOT NULL
    GROUP BY column_name
), named AS (
    SELECT lower(name) AS column_name, count(*) AS n_files
    FROM (SELECT unnest(fields) AS name FROM split_rides WHERE line_no = 1)
    GROUP BY column_name
)
SELECT column_name, coalesce(kind, 'string') AS inferred_type, n_files, coalesce(filled, 0) AS filled_values,
    (SELECT count(*) FROM data_lines WHERE ok) - filled_values AS null_values,
    CASE WHEN kind IN ('bigint', 'double') THEN mean END AS mean_value,
    (SELECT count(*) FROM data_lines WHERE NOT ok) AS broken_lines
FROM named LEFT JOIN measured USING (column_name)
