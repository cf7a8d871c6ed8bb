-- Davies-Bouldin index of the full k-means model on 100 replicate samples (fraction 0.001, seed 7).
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
grid AS (SELECT r.replicate, c.cluster_id, c.centre FROM reps r CROSS JOIN centres c),
s AS (
    SELECT g.*, coalesce(sc.s, 0.0) AS s FROM grid g
    LEFT JOIN (SELECT replicate, cluster_id, avg(distance) AS s FROM labelled GROUP BY replicate, cluster_id) sc
    USING (replicate, cluster_id)
), ratios AS (
    SELECT a.replicate, a.cluster_id,
        max(CASE WHEN list_distance(a.centre, b.centre) = 0 THEN 'Infinity'::DOUBLE
                 ELSE (a.s + b.s) / list_distance(a.centre, b.centre) END) AS worst
    FROM s a JOIN s b ON a.replicate = b.replicate AND a.cluster_id <> b.cluster_id
    GROUP BY a.replicate, a.cluster_id
), seen AS (SELECT DISTINCT replicate FROM labelled)
SELECT 'davies_bouldin' AS measure, r.replicate,
    CASE WHEN seen.replicate IS NULL THEN 0.0
         ELSE coalesce((SELECT sum(worst) FROM ratios x WHERE x.replicate = r.replicate), 0.0) / (SELECT count(*) FROM centres) END AS value,
    'KMeans' AS algorithm, 1.0::DOUBLE AS fraction, 1451606400000::BIGINT AS run_id
FROM reps r LEFT JOIN seen USING (replicate)
