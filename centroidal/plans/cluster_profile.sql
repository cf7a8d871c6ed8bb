-- Size, distinct events, mean features and distances per cluster of the full k-means model.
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
),
slots AS (SELECT cluster_id, i, avg(x[i]) AS m FROM labelled CROSS JOIN range(1, 11) r(i) GROUP BY cluster_id, i),
means AS (SELECT cluster_id, list(m ORDER BY i) AS mean FROM slots GROUP BY cluster_id)
SELECT l.cluster_id, count(*) AS size, count(DISTINCT l.event_id) AS events, any_value(m.mean) AS mean,
    avg(l.distance) AS scatter, max(l.distance) AS max_distance
FROM labelled l JOIN means m USING (cluster_id) GROUP BY l.cluster_id
