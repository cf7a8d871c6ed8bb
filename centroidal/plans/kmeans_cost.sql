-- Points and sum of squared distances to the nearest centre, per usable event model.
WITH points AS (
    SELECT * FROM event_points
    WHERE len(x) = 10 AND list_bool_and(list_transform(x, lambda v: coalesce(isfinite(v), false)))
), info AS (
    SELECT model_path, max(len(centre)) AS dims,
        count(DISTINCT cluster_id) = count(*) AND min(len(centre)) = max(len(centre))
        AND bool_and(list_bool_and(list_transform(centre, lambda v: coalesce(isfinite(v), false)))) AS usable
    FROM model_centres GROUP BY model_path
), models AS (
    SELECT m.model_path, CAST(m.cluster_id AS BIGINT) AS cluster_id, m.centre
    FROM model_centres m JOIN info USING (model_path) WHERE info.usable AND info.dims = 10
), labelled AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT m.model_path, p.point_id, p.event_id, p.x, m.cluster_id, list_distance(p.x, m.centre) AS distance,
            row_number() OVER (PARTITION BY m.model_path, p.point_id ORDER BY list_distance(p.x, m.centre), m.cluster_id) AS rn
        FROM points p CROSS JOIN models m
    ) WHERE rn = 1
)
SELECT m.model_path, count(l.point_id) AS points, coalesce(sum(l.distance * l.distance), 0.0) AS cost
FROM (SELECT DISTINCT model_path FROM models) m LEFT JOIN labelled l USING (model_path)
GROUP BY m.model_path
