SELECT * FROM plausible_trips WHERE distance_km <= (SELECT limit_km FROM distance_limit)
