SELECT distance_km AS limit_km
FROM raw_trips
WHERE distance_km IS NOT NULL
QUALIFY row_number() OVER (ORDER BY distance_km) = (99 * count(*) OVER () + 99) // 100
