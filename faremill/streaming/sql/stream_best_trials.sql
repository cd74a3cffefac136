SELECT run_id, count(loss) AS n_finished, count(*) FILTER (status = 'new') AS n_queued,
    count(*) - n_finished - n_queued AS n_failed,
    first(trial_id ORDER BY loss, trial_id) FILTER (loss IS NOT NULL) AS best_trial_id, min(loss) AS best_loss
FROM logged_trials
GROUP BY run_id
