SELECT DISTINCT * REPLACE (CASE WHEN status = 'ok' AND isfinite(loss) THEN loss END AS loss),
    ([layer_1, layer_2, layer_3]::INT[])[:n_layers] AS widths
FROM tuning_trials
