SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY loss, trial_id) AS place
FROM logged_trials
WHERE loss IS NOT NULL
