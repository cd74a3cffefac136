SELECT trial_id, run_id, widths,
    (318 + 12 + (23 + 3) * widths[1] + coalesce((widths[1] + 3) * widths[2], 0)
        + coalesce((widths[2] + 3) * widths[3], 0) + widths[-1] + 1)::BIGINT AS parameter_count
FROM logged_trials
