SELECT trip_id, distance_km FROM raw_trips
