-- Points per cluster, and those within 1% of a second centre, for the full k-means model.
WITH points AS (
    SELECT * FROM event_points
    WHERE len(x) = 10 AND list_bool_and(list_transform(x, lambda v: coalesce(isfinite(v), false)))
), centres AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/KMeans/1.0/1451606400000'
),
d AS (
    SELECT p.point_id, c.cluster_id, list_distance(p.x, c.centre) AS dist,
        row_number() OVER (PARTITION BY p.point_id ORDER BY list_distance(p.x, c.centre), c.cluster_id) AS rn
    FROM points p CROSS JOIN centres c
), two AS (
    SELECT point_id, max(CASE WHEN rn = 1 THEN cluster_id END) AS cluster_id,
        max(CASE WHEN rn = 1 THEN dist END) AS d1, max(CASE WHEN rn = 2 THEN dist END) AS d2
    FROM d WHERE rn <= 2 GROUP BY point_id
)
SELECT cluster_id, count(*) AS points, count(CASE WHEN d2 - d1 <= 0.01 * d1 THEN 1 END) AS ambiguous
FROM two GROUP BY cluster_id
