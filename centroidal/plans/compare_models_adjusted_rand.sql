-- adjusted_rand agreement of the k-means and fuzzy models on 100 shared replicate samples.
WITH points AS (
    SELECT * FROM event_points
    WHERE len(x) = 10 AND list_bool_and(list_transform(x, lambda v: coalesce(isfinite(v), false)))
), ca AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/KMeans/1.0/1451606400000'
), cb AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/FuzzyCMeans/0.01/1452038400000'
), reps AS (
    SELECT CAST(range AS INTEGER) AS replicate FROM range(1, 101)
), sampled AS (
    SELECT r.replicate, p.point_id, p.x FROM points p CROSS JOIN reps r
    WHERE ('0x' || substr(md5('7' || ':' || r.replicate::VARCHAR || ':' || p.point_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.001
),
la AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, c.cluster_id, list_distance(p.x, c.centre) AS distance,
            row_number() OVER (PARTITION BY p.point_id, p.replicate ORDER BY list_distance(p.x, c.centre), c.cluster_id) AS rn
        FROM sampled p CROSS JOIN ca c
    ) WHERE rn = 1
),
lab AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT la.replicate, la.point_id, la.cluster_id AS cluster_a, cb.cluster_id AS cluster_b,
            row_number() OVER (PARTITION BY la.replicate, la.point_id ORDER BY list_distance(la.x, cb.centre), cb.cluster_id) AS rn
        FROM la CROSS JOIN cb
    ) WHERE rn = 1
),
counts AS (SELECT replicate, cluster_a, cluster_b, count(*) AS points FROM lab GROUP BY replicate, cluster_a, cluster_b),
cells AS (SELECT replicate, sum(points) AS n, sum(points * (points - 1) / 2.0) AS s_ab FROM counts GROUP BY replicate),
rs AS (SELECT replicate, sum(a * (a - 1) / 2.0) AS s_a FROM (SELECT replicate, sum(points) AS a FROM counts GROUP BY replicate, cluster_a) GROUP BY replicate),
cs AS (SELECT replicate, sum(b * (b - 1) / 2.0) AS s_b FROM (SELECT replicate, sum(points) AS b FROM counts GROUP BY replicate, cluster_b) GROUP BY replicate),
t AS (
    SELECT r.replicate, coalesce(n, 0) AS n, s_ab, s_a, s_b, coalesce(n, 0) * (coalesce(n, 0) - 1) / 2.0 AS pairs
    FROM reps r LEFT JOIN cells USING (replicate) LEFT JOIN rs USING (replicate) LEFT JOIN cs USING (replicate)
),
scored AS (
    SELECT replicate,
        CASE WHEN n >= 2 THEN (pairs - s_a - s_b + 2 * s_ab) / pairs END AS rand,
        CASE WHEN n >= 2 AND (s_a + s_b) / 2 <> s_a * s_b / pairs
             THEN (s_ab - s_a * s_b / pairs) / ((s_a + s_b) / 2 - s_a * s_b / pairs) END AS adjusted_rand
    FROM t
)
SELECT 'adjusted_rand' AS measure, replicate, adjusted_rand AS value, 'KMeans' AS a_algorithm, 1.0::DOUBLE AS a_fraction, 1451606400000::BIGINT AS a_run_id, 'FuzzyCMeans' AS b_algorithm, 0.01::DOUBLE AS b_fraction, 1452038400000::BIGINT AS b_run_id
FROM scored
