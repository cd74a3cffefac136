SELECT trip_id, input_vector FROM model_fares WHERE kind = 'trip' AND age = 1
