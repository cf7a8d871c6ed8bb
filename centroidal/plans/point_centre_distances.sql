-- Distance from every finite point to every centre of a fuzzy model.
WITH points AS (
    SELECT * FROM event_points
    WHERE len(x) = 10 AND list_bool_and(list_transform(x, lambda v: coalesce(isfinite(v), false)))
), centres AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/FuzzyCMeans/0.01/1452038400000'
)
SELECT p.point_id, c.cluster_id, list_distance(p.x, c.centre) AS distance
FROM points p CROSS JOIN centres c
