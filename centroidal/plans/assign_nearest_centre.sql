-- Nearest centre of the full k-means model for every finite point.
WITH points AS (
    SELECT * FROM event_points
    WHERE len(x) = 10 AND list_bool_and(list_transform(x, lambda v: coalesce(isfinite(v), false)))
), centres AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/KMeans/1.0/1451606400000'
), labelled AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, c.cluster_id, list_distance(p.x, c.centre) AS distance,
            row_number() OVER (PARTITION BY p.point_id ORDER BY list_distance(p.x, c.centre), c.cluster_id) AS rn
        FROM points p CROSS JOIN centres c
    ) WHERE rn = 1
)
SELECT point_id, cluster_id, distance FROM labelled
