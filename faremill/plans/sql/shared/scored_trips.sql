SELECT * FROM model_fares WHERE kind = 'trip' AND age = 1 AND input_vector IS NOT NULL
