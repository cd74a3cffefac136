WITH points AS (
    SELECT trial_id, run_id, status, unnest(range(7)) AS axis,
        unnest([n_layers, ln(lr / 1e-4) / ln(1000), ln(wd / 1e-4) / ln(3000), (dp - 0.001) / 0.499,
            ln(layer_1 / 8) / ln(8), ln(layer_2 / 8) / ln(8), ln(layer_3 / 8) / ln(8)]) AS x
    FROM logged_trials
), members AS (
    SELECT trial_id, place <= least(25, ceil(sqrt(count(*) OVER (PARTITION BY run_id)) / 4)) AS good
    FROM finished_trials
    QUALIFY count(*) OVER (PARTITION BY run_id) >= 20
), densities AS (
    SELECT queued.trial_id, run_id, axis, good,
        CASE WHEN axis = 0 THEN (1 + count(*) FILTER (member.x = queued.x)) / (count(*) + 3)
            ELSE (1 + sum(exp(-(((queued.x - member.x) / 0.2) ** 2) / 2) / (0.2 * sqrt(2 * pi())) ORDER BY member.x))
                / (count(*) + 1) END AS density
    FROM points AS queued JOIN (points JOIN members USING (trial_id)) AS member USING (run_id, axis)
    WHERE queued.status = 'new'
    GROUP BY queued.trial_id, run_id, axis, good
)
SELECT trial_id, run_id, sum(CASE WHEN good THEN ln(density) ELSE -ln(density) END ORDER BY axis, good) AS score,
    row_number() OVER (PARTITION BY run_id ORDER BY score DESC, trial_id)::INT AS queue_rank
FROM densities
GROUP BY trial_id, run_id
