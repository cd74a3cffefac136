SELECT pickup_month, count(*) AS n_rows,
    count(*) FILTER (hour != hour(civil)) AS hour_differs,
    count(*) FILTER (am_pm != (hour(civil) >= 12)::INT) AS am_pm_differs,
    count(*) FILTER (weekday != dayofweek(civil)) AS weekday_differs
FROM (SELECT *, pickup_datetime AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS civil FROM raw_trips)
WHERE pickup_datetime IS NOT NULL
GROUP BY pickup_month
