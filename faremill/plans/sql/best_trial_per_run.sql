SELECT run_id, coalesce(n_trials, 0) AS n_trials, coalesce(n_finished, 0) AS n_finished,
    trial_id AS best_trial_id, loss, lr, wd, dp, widths, 8 * lr AS adjusted_lr
FROM tuning_runs
LEFT JOIN (SELECT run_id, count(*) AS n_trials, count(loss) AS n_finished FROM logged_trials GROUP BY 1) USING (run_id)
LEFT JOIN (SELECT * FROM finished_trials WHERE place = 1) USING (run_id)
