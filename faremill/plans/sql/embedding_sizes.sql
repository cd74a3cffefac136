WITH categories AS (
    SELECT split, unnest(['hour', 'am_pm', 'weekday']) AS feature, unnest([hour, am_pm, weekday]) AS value
    FROM clean_trips
), sizes AS (
    SELECT feature, max(value) + 1 AS n_categories FROM categories WHERE split = 'train' GROUP BY feature
)
SELECT feature, n_categories, least(50, (n_categories + 1) // 2) AS width,
    count(*) FILTER (split = 'valid' AND value >= n_categories) AS valid_rows_outside
FROM sizes JOIN categories USING (feature)
GROUP BY feature, n_categories
