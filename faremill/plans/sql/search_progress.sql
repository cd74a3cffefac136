WITH steps AS (
    SELECT trial_id, run_id, row_number() OVER so_far AS trial_no, min(loss) OVER so_far AS best_loss,
        coalesce(loss < min(loss) OVER earlier, loss IS NOT NULL) AS improved,
        min(loss) OVER (PARTITION BY run_id) AS final_loss
    FROM logged_trials
    WINDOW so_far AS (PARTITION BY run_id ORDER BY trial_id),
        earlier AS (PARTITION BY run_id ORDER BY trial_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT trial_id, run_id, trial_no::INT AS trial_no, best_loss, improved,
    (trial_no - max(trial_no) FILTER (improved) OVER (PARTITION BY run_id ORDER BY trial_id))::INT AS trials_since_best,
    best_loss - final_loss AS regret
FROM steps
