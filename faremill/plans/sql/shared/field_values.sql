-- One row per field, with its value under each type that it fits.
SELECT *,
    CASE WHEN regexp_full_match(field, '-?\d+') THEN try_cast(field AS BIGINT) END AS whole,
    regexp_full_match(field, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AS is_number,
    CASE WHEN is_number AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number,
    CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d UTC|T\d\d:\d\d:\d\dZ)') AND field >= '0001'
        THEN try_strptime(replace(field[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS moment
FROM (
    SELECT file_name, line_no, len(fields) AS width, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM line_fields
)
