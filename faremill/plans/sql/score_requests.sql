SELECT request_id, used_model_id, status, predicted_fare FROM quoted_requests
