-- Compactness, separation and Davies-Bouldin index of every usable event model on the same 100 samples.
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
        SELECT m.model_path, s.replicate, s.point_id, m.cluster_id, list_distance(s.x, m.centre) AS distance,
            row_number() OVER (PARTITION BY m.model_path, s.replicate, s.point_id ORDER BY list_distance(s.x, m.centre), m.cluster_id) AS rn
        FROM sampled s CROSS JOIN models m
    ) WHERE rn = 1
),
grid AS (SELECT DISTINCT m.model_path, r.replicate FROM models m CROSS JOIN reps r),
scatter AS (SELECT model_path, replicate, cluster_id, avg(distance) AS s FROM labelled GROUP BY ALL),
compact AS (
    SELECT g.model_path, g.replicate, avg(s.s) AS value
    FROM grid g LEFT JOIN scatter s USING (model_path, replicate) GROUP BY g.model_path, g.replicate
),
k AS (SELECT model_path, count(*) AS k FROM models GROUP BY model_path),
psum AS (
    SELECT a.model_path, sum(list_distance(a.centre, b.centre)) AS d
    FROM models a JOIN models b ON a.model_path = b.model_path AND a.cluster_id <> b.cluster_id GROUP BY a.model_path
),
sep AS (
    SELECT g.model_path, g.replicate, CASE WHEN k.k > 1 THEN 2.0 / (k.k * k.k - k.k) * coalesce(p.d, 0) END AS value
    FROM grid g JOIN k USING (model_path) LEFT JOIN psum p USING (model_path)
),
cs AS (
    SELECT g.model_path, g.replicate, m.cluster_id, m.centre, coalesce(s.s, 0.0) AS s
    FROM grid g JOIN models m USING (model_path) LEFT JOIN scatter s USING (model_path, replicate, cluster_id)
),
worst AS (
    SELECT a.model_path, a.replicate, a.cluster_id,
        max(CASE WHEN list_distance(a.centre, b.centre) = 0 THEN 'Infinity'::DOUBLE
                 ELSE (a.s + b.s) / list_distance(a.centre, b.centre) END) AS w
    FROM cs a JOIN cs b ON a.model_path = b.model_path AND a.replicate = b.replicate AND a.cluster_id <> b.cluster_id
    GROUP BY ALL
),
seen AS (SELECT DISTINCT model_path, replicate FROM labelled),
db AS (
    SELECT g.model_path, g.replicate,
        CASE WHEN seen.replicate IS NULL THEN 0.0 ELSE coalesce(w.total, 0.0) / k.k END AS value
    FROM grid g JOIN k USING (model_path)
    LEFT JOIN (SELECT model_path, replicate, sum(w) AS total FROM worst GROUP BY ALL) w USING (model_path, replicate)
    LEFT JOIN seen USING (model_path, replicate)
),
allm AS (
    SELECT model_path, 'compactness' AS measure, replicate, value FROM compact
    UNION ALL SELECT model_path, 'separation', replicate, value FROM sep
    UNION ALL SELECT model_path, 'davies_bouldin', replicate, value FROM db
)
SELECT model_path, measure, replicate, value, CASE WHEN regexp_full_match(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)') THEN regexp_extract(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)', 1) END AS algorithm, CASE WHEN regexp_full_match(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)') THEN TRY_CAST(regexp_extract(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)', 2) AS DOUBLE) END AS fraction, CASE WHEN regexp_full_match(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)') THEN TRY_CAST(regexp_extract(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)', 3) AS BIGINT) END AS run_id FROM allm
