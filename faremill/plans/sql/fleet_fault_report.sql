WITH faults AS (
    -- A long trip is not clean, but it is plausible.
    SELECT *, list_filter(broken, lambda rule: rule != 7 OR (distance_km >= 0.01) IS NOT TRUE) AS faults
    FROM judged_trips
), worst AS (
    SELECT fleet_id, rule_names[rule] AS most_broken_rule
    FROM (SELECT fleet_id, rule_names, unnest(faults) AS rule FROM faults)
    GROUP BY fleet_id, rule_names, rule
    QUALIFY row_number() OVER (PARTITION BY fleet_id ORDER BY count(*) DESC, rule) = 1
)
SELECT faults.fleet_id, count(*) AS n_rows,
    count(*) FILTER (NOT (sound_route AND sound_fare)) AS implausible_rows,
    count(*) FILTER (0 IN (pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude)) AS unlocated_rows,
    count(*) FILTER (
        pickup_longitude BETWEEN 40 AND 42 AND dropoff_longitude BETWEEN 40 AND 42
        AND pickup_latitude BETWEEN -75 AND -72 AND dropoff_latitude BETWEEN -75 AND -72
    ) AS swapped_rows,
    implausible_rows / n_rows AS implausible_share,
    most_broken_rule
FROM faults LEFT JOIN worst ON faults.fleet_id IS NOT DISTINCT FROM worst.fleet_id
GROUP BY faults.fleet_id, most_broken_rule
