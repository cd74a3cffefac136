WITH placed AS (
    SELECT pickup_datetime, count(*) OVER () AS m,
        row_number() OVER (ORDER BY pickup_datetime) AS place, rank() OVER (ORDER BY pickup_datetime) - 1 AS earlier
    FROM clean_trips
)
SELECT train_percent, pickup_datetime AS cut_time, earlier AS train_rows, m - earlier AS valid_rows
FROM (SELECT *, unnest([80, 90, 95, 99]) AS train_percent FROM placed)
WHERE place = (train_percent * m + 99) // 100
