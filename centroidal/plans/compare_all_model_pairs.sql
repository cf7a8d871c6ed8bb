-- Adjusted Rand index of every pair of usable event models on 100 shared samples.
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
), reps AS (
    SELECT CAST(range AS INTEGER) AS replicate FROM range(1, 101)
), sampled AS (
    SELECT r.replicate, p.point_id, p.x FROM points p CROSS JOIN reps r
    WHERE ('0x' || substr(md5('7' || ':' || r.replicate::VARCHAR || ':' || p.point_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.001
),
labelled AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT m.model_path, s.replicate, s.point_id, m.cluster_id,
            row_number() OVER (PARTITION BY m.model_path, s.replicate, s.point_id ORDER BY list_distance(s.x, m.centre), m.cluster_id) AS rn
        FROM sampled s CROSS JOIN models m
    ) WHERE rn = 1
),
names AS (SELECT DISTINCT model_path FROM models),
pairs AS (SELECT a.model_path AS model_a, b.model_path AS model_b FROM names a JOIN names b ON a.model_path < b.model_path),
counts AS (
    SELECT a.model_path AS model_a, b.model_path AS model_b, a.replicate, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS points
    FROM labelled a JOIN labelled b ON a.replicate = b.replicate AND a.point_id = b.point_id AND a.model_path < b.model_path
    GROUP BY ALL
),
cells AS (SELECT model_a, model_b, replicate, sum(points) AS n, sum(points * (points - 1) / 2.0) AS s_ab FROM counts GROUP BY ALL),
rs AS (SELECT model_a, model_b, replicate, sum(a * (a - 1) / 2.0) AS s_a FROM (SELECT model_a, model_b, replicate, sum(points) AS a FROM counts GROUP BY model_a, model_b, replicate, cluster_a) GROUP BY ALL),
cs AS (SELECT model_a, model_b, replicate, sum(b * (b - 1) / 2.0) AS s_b FROM (SELECT model_a, model_b, replicate, sum(points) AS b FROM counts GROUP BY model_a, model_b, replicate, cluster_b) GROUP BY ALL),
t AS (
    SELECT p.model_a, p.model_b, r.replicate, coalesce(n, 0) AS n, s_ab, s_a, s_b, coalesce(n, 0) * (coalesce(n, 0) - 1) / 2.0 AS pr
    FROM pairs p CROSS JOIN reps r
    LEFT JOIN cells USING (model_a, model_b, replicate) LEFT JOIN rs USING (model_a, model_b, replicate) LEFT JOIN cs USING (model_a, model_b, replicate)
)
SELECT model_a, model_b, replicate,
    CASE WHEN n >= 2 AND (s_a + s_b) / 2 <> s_a * s_b / pr THEN (s_ab - s_a * s_b / pr) / ((s_a + s_b) / 2 - s_a * s_b / pr) END AS value
FROM t
