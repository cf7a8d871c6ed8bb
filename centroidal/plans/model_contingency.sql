-- Points per pair of clusters under the k-means and fuzzy models.
WITH points AS (
    SELECT * FROM event_points
    WHERE len(x) = 10 AND list_bool_and(list_transform(x, lambda v: coalesce(isfinite(v), false)))
), ca AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/KMeans/1.0/1451606400000'
), cb AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/FuzzyCMeans/0.01/1452038400000'
),
la AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, c.cluster_id, list_distance(p.x, c.centre) AS distance,
            row_number() OVER (PARTITION BY p.point_id ORDER BY list_distance(p.x, c.centre), c.cluster_id) AS rn
        FROM points p CROSS JOIN ca c
    ) WHERE rn = 1
),
lab AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT la.point_id, la.cluster_id AS cluster_a, cb.cluster_id AS cluster_b,
            row_number() OVER (PARTITION BY la.point_id ORDER BY list_distance(la.x, cb.centre), cb.cluster_id) AS rn
        FROM la CROSS JOIN cb
    ) WHERE rn = 1
)
SELECT cluster_a, cluster_b, count(*) AS points FROM lab GROUP BY cluster_a, cluster_b
