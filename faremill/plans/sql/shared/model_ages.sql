SELECT model_id, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age FROM fare_models
