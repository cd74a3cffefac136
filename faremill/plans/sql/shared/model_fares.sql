-- Every model's fare for every plausible trip and correction, and that of the model asked for by each sound request.
WITH inputs AS (
    SELECT ride.* EXCLUDE (model_id), model.model_id, age, hidden_layers AS layers, out_weight, out_bias,
        hour_embedding[hour + 1] || am_pm_embedding[am_pm + 1] || weekday_embedding[weekday + 1] || list_transform(
            [pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, passenger_count, distance_km],
            lambda v, i: ((v - feature_mean[i]) / greatest(feature_stddev[i], 1e-5) - input_norm.running_mean[i])
                / sqrt(input_norm.running_var[i] + 1e-5) * input_norm.gamma[i] + input_norm.beta[i]
        ) AS input_vector
    FROM measured_rides AS ride
    JOIN (fare_models AS model JOIN model_ages USING (model_id))
        ON kind != 'request' OR coalesce(ride.model_id = model.model_id, age = 1)
    WHERE sound_route AND (kind = 'request' OR sound_fare)
), first_layer AS (
    SELECT *, list_transform(layers[1].weight, lambda w, i:
        (greatest(0, list_dot_product(w, input_vector) + layers[1].bias[i]) - layers[1].running_mean[i])
        / sqrt(layers[1].running_var[i] + 1e-5) * layers[1].gamma[i] + layers[1].beta[i]) AS x1
    FROM inputs
), second_layer AS (
    SELECT *, coalesce(list_transform(layers[2].weight, lambda w, i:
        (greatest(0, list_dot_product(w, x1) + layers[2].bias[i]) - layers[2].running_mean[i])
        / sqrt(layers[2].running_var[i] + 1e-5) * layers[2].gamma[i] + layers[2].beta[i]), x1) AS x2
    FROM first_layer
), third_layer AS (
    SELECT *, coalesce(list_transform(layers[3].weight, lambda w, i:
        (greatest(0, list_dot_product(w, x2) + layers[3].bias[i]) - layers[3].running_mean[i])
        / sqrt(layers[3].running_var[i] + 1e-5) * layers[3].gamma[i] + layers[3].beta[i]), x2) AS x3
    FROM second_layer
)
SELECT * EXCLUDE (layers, out_weight, out_bias, x1, x2, x3),
    CASE WHEN input_vector IS NOT NULL THEN list_dot_product(out_weight, x3) + out_bias END AS predicted_fare,
    predicted_fare - fare_amount AS miss,
    CASE WHEN abs(miss) < 1 THEN miss * miss / 2 ELSE abs(miss) - 0.5 END AS loss
FROM third_layer
