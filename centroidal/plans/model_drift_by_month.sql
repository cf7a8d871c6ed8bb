-- Fit of the full k-means model to the ok lines that arrived in each month, against the stored points.
WITH split AS (
    SELECT CAST(date_trunc('month', arrived_at) AS DATE) AS month, string_split(line, chr(9)) AS f FROM event_lines
), sel AS (
    SELECT month, f, [f[5], f[31], f[32], f[33], f[34], f[35], f[40], f[41], f[47], f[48]] AS raw FROM split
), txt AS (
    SELECT month, f, raw, list_transform(raw, lambda v: regexp_replace(v, '^\s+|\s+$', '', 'g')) AS t FROM sel
), new_points AS (
    SELECT month, list_transform(t, lambda v: TRY_CAST(v AS DOUBLE)) AS x FROM txt
    WHERE len(f) >= 48 AND NOT list_contains(raw, '')
        AND list_bool_and(list_transform(t, lambda v: coalesce(regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)))
        AND list_bool_and(list_transform(t, lambda v: coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false)))
), points AS (
    SELECT row_number() OVER () AS id, month, x FROM (
        SELECT month, x FROM new_points WHERE month IS NOT NULL
        UNION ALL
        SELECT NULL, x FROM event_points
        WHERE len(x) = 10 AND list_bool_and(list_transform(x, lambda v: coalesce(isfinite(v), false)))
    )
), centres AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/KMeans/1.0/1451606400000'
), labelled AS (
    SELECT p.id, any_value(p.month) AS month, min({'d': list_distance(p.x, c.centre), 'c': c.cluster_id}) AS near
    FROM points p CROSS JOIN centres c GROUP BY p.id
), periods AS (
    SELECT month, count(*) AS points, median(near.d) AS middle FROM labelled GROUP BY month
), shares AS (
    SELECT p.month, c.cluster_id, count(l.id) / any_value(p.points) AS share
    FROM periods p CROSS JOIN (SELECT DISTINCT cluster_id FROM centres) c
    LEFT JOIN labelled l ON l.month IS NOT DISTINCT FROM p.month AND l.near.c = c.cluster_id
    GROUP BY p.month, c.cluster_id
), shifts AS (
    SELECT a.month, sum(abs(a.share - b.share)) / 2 AS shift
    FROM shares a JOIN shares b ON a.cluster_id = b.cluster_id AND b.month IS NULL
    WHERE a.month IS NOT NULL GROUP BY a.month
)
SELECT p.month, p.points, p.middle AS median_distance, p.middle / nullif(s.middle, 0) AS distance_ratio, f.shift
FROM periods p LEFT JOIN periods s ON s.month IS NULL LEFT JOIN shifts f ON f.month = p.month
WHERE p.month IS NOT NULL
