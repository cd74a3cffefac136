SELECT trip_id, local_time AS edt_pickup_datetime, hour, am_pm, weekday,
    epoch(date_trunc('second', local_time))::BIGINT AS seconds_count
FROM raw_trips
