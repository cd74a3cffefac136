WITH excesses AS (
    SELECT *, loss - min(loss) OVER (PARTITION BY run_id) AS excess FROM finished_trials
), bucketed AS (
    SELECT excess, unnest(['lr', 'wd', 'dp', 'n_layers', 'layer_1', 'layer_2', 'layer_3']) AS setting,
        floor(unnest([2 * log10(lr), 2 * log10(wd), 10 * dp, n_layers,
            widths[1] / 8, widths[2] / 8, widths[3] / 8]))::INT AS bucket
    FROM excesses
)
SELECT setting, bucket, count(*) AS n_trials, count(*) FILTER (excess = 0) AS n_winners, avg(excess) AS mean_excess,
    list(excess ORDER BY excess)[(count(*) + 1) // 2] AS median_excess
FROM bucketed
WHERE bucket IS NOT NULL
GROUP BY setting, bucket
