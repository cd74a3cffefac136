SELECT * FROM raw_trips WHERE sound_route AND sound_fare
