WITH lines AS (
    SELECT test_month, count(*) AS train_rows, avg(fare_amount) AS mean_fare,
        regr_intercept(fare_amount, distance_km) AS base_fare, regr_slope(fare_amount, distance_km) AS rate_per_km
    FROM (SELECT DISTINCT pickup_month AS test_month FROM plausible_trips)
    JOIN plausible_trips ON pickup_month < test_month
    GROUP BY test_month
    HAVING count(*) >= 100 AND min(distance_km) < max(distance_km)
)
SELECT test_month, train_rows, count(*) AS test_rows, base_fare, rate_per_km,
    sqrt(avg((base_fare + rate_per_km * distance_km - fare_amount) ** 2)) AS rmse,
    sqrt(avg((mean_fare - fare_amount) ** 2)) AS baseline_rmse
FROM lines JOIN plausible_trips ON pickup_month = test_month
GROUP BY test_month, train_rows, base_fare, rate_per_km
