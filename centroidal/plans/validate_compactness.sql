-- Compactness of the full k-means model on 100 replicate samples (fraction 0.001, seed 7).
WITH points AS (
    SELECT * FROM event_points
    WHERE len(x) = 10 AND list_bool_and(list_transform(x, lambda v: coalesce(isfinite(v), false)))
), centres AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/KMeans/1.0/1451606400000'
), reps AS (
    SELECT CAST(range AS INTEGER) AS replicate FROM range(1, 101)
), sampled AS (
    SELECT r.replicate, p.point_id, p.x FROM points p CROSS JOIN reps r
    WHERE ('0x' || substr(md5('7' || ':' || r.replicate::VARCHAR || ':' || p.point_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.001
),
labelled AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, c.cluster_id, list_distance(p.x, c.centre) AS distance,
            row_number() OVER (PARTITION BY p.point_id, p.replicate ORDER BY list_distance(p.x, c.centre), c.cluster_id) AS rn
        FROM sampled p CROSS JOIN centres c
    ) WHERE rn = 1
),
scatter AS (SELECT replicate, cluster_id, avg(distance) AS s FROM labelled GROUP BY replicate, cluster_id)
SELECT 'compactness' AS measure, r.replicate, avg(s.s) AS value, 'KMeans' AS algorithm, 1.0::DOUBLE AS fraction, 1451606400000::BIGINT AS run_id
FROM reps r LEFT JOIN scatter s USING (replicate) GROUP BY r.replicate
