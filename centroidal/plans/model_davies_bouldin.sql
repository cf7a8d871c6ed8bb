-- Davies-Bouldin index per usable event model over all finite points.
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
), s AS (
    SELECT m.*, coalesce(sc.s, 0.0) AS s FROM models m
    LEFT JOIN (SELECT model_path, cluster_id, avg(distance) AS s FROM labelled GROUP BY model_path, cluster_id) sc
    USING (model_path, cluster_id)
), ratios AS (
    SELECT a.model_path, a.cluster_id,
        max(CASE WHEN list_distance(a.centre, b.centre) = 0 THEN 'Infinity'::DOUBLE
                 ELSE (a.s + b.s) / list_distance(a.centre, b.centre) END) AS worst
    FROM s a JOIN s b ON a.model_path = b.model_path AND a.cluster_id <> b.cluster_id
    GROUP BY a.model_path, a.cluster_id
)
SELECT k.model_path, coalesce(r.total, 0.0) / k.k AS value
FROM (SELECT model_path, count(*) AS k FROM models GROUP BY model_path) k
LEFT JOIN (SELECT model_path, sum(worst) AS total FROM ratios GROUP BY model_path) r USING (model_path)
