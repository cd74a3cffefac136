WITH rounded AS (
    SELECT * REPLACE (CASE WHEN feature = 'distance_km' THEN round(value, 6) ELSE value END AS value)
    FROM feature_values
), deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM rounded WHERE kind = 'trip' GROUP BY feature)
), binned AS (
    SELECT kind, strftime(requested_at, '%Y-%m') AS request_month, feature,
        len(list_filter(edges, lambda edge: edge < value)) AS own_bin, unnest(range(10)) AS bin
    FROM rounded JOIN deciles USING (feature)
), shares AS (
    SELECT kind, request_month, feature, bin, count(*) AS total,
        (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS share
    FROM binned
    GROUP BY kind, request_month, feature, bin
)
SELECT r.request_month, feature, r.total AS n_requests, sum((r.share - t.share) * ln(r.share / t.share)) AS psi
FROM shares AS r JOIN shares AS t USING (feature, bin)
WHERE r.kind = 'request' AND t.kind = 'trip'
GROUP BY ALL
