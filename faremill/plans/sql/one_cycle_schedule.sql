WITH lengths AS (
    SELECT run_id, 8 * lr AS peak, (train_rows + 32767) // 32768 AS batches,
        batches * coalesce(number_of_epochs, 3) AS total
    FROM tuning_runs JOIN finished_trials USING (run_id)
    WHERE place = 1 AND train_rows > 0
), steps AS (
    SELECT *, step / total AS p FROM (SELECT *, unnest(range(total)) AS step FROM lengths)
)
SELECT run_id, step, (step // batches + 1)::INT AS epoch,
    CASE WHEN p < 0.25 THEN peak / 25 + (peak - peak / 25) * (1 - cos(pi() * p / 0.25)) / 2
        ELSE peak + (peak / 100000 - peak) * (1 - cos(pi() * (p - 0.25) / 0.75)) / 2 END AS learning_rate
FROM steps
