WITH budgets AS (
    SELECT run_id, (SELECT count(*) FROM plausible_trips) AS n_rows, coalesce(utilisation, 0.1) AS share,
        CASE WHEN available_memory > 0 AND isfinite(share) AND share > 0 THEN available_memory::DOUBLE END AS memory
    FROM tuning_runs
)
SELECT run_id, n_rows, share * memory / 72 AS max_rows, ceil(n_rows / max_rows)::BIGINT AS n_loads,
    CASE WHEN memory IS NOT NULL THEN least(100000, 0.1 * memory / 72) END AS tuning_rows,
    CASE WHEN memory IS NULL THEN NULL WHEN n_rows = 0 THEN 1 ELSE least(1, tuning_rows / n_rows) END AS sample_fraction
FROM budgets
