SELECT * FROM measured_rides WHERE kind = 'trip'
