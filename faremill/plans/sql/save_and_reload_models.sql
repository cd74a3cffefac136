WITH kept AS (
    SELECT model_name, model_id, list_transform(hidden_layers, lambda layer: len(layer.bias)::INT) AS widths
    FROM fare_models
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, model_id DESC) = 1
)
SELECT kept.*, count(predicted_fare) AS scored_rows, avg(predicted_fare) AS mean_prediction
FROM kept LEFT JOIN (SELECT * FROM model_fares WHERE kind = 'trip') USING (model_id)
GROUP BY ALL
