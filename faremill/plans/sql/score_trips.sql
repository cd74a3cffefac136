SELECT trip_id, model_id, fare_amount, predicted_fare FROM model_fares WHERE kind = 'trip' AND age = 1
