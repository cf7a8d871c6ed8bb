-- Rand and adjusted Rand index of the k-means and fuzzy models over all finite points.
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
),
counts AS (SELECT cluster_a, cluster_b, count(*) AS points FROM lab GROUP BY cluster_a, cluster_b),
cells AS (SELECT sum(points) AS n, sum(points * (points - 1) / 2.0) AS s_ab FROM counts),
rs AS (SELECT sum(a * (a - 1) / 2.0) AS s_a FROM (SELECT sum(points) AS a FROM counts GROUP BY cluster_a)),
cs AS (SELECT sum(b * (b - 1) / 2.0) AS s_b FROM (SELECT sum(points) AS b FROM counts GROUP BY cluster_b)),
t AS (SELECT coalesce(n, 0) AS n, s_ab, s_a, s_b, coalesce(n, 0) * (coalesce(n, 0) - 1) / 2.0 AS pairs FROM cells, rs, cs)
SELECT CAST(n AS BIGINT) AS n,
    CASE WHEN n >= 2 THEN (pairs - s_a - s_b + 2 * s_ab) / pairs END AS rand,
    CASE WHEN n >= 2 AND (s_a + s_b) / 2 <> s_a * s_b / pairs
         THEN (s_ab - s_a * s_b / pairs) / ((s_a + s_b) / 2 - s_a * s_b / pairs) END AS adjusted_rand
FROM t
