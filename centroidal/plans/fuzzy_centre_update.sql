-- One fuzzy centre update (m = 2) of the demo fuzzy model on the demo points.
WITH demo AS (
    SELECT file_name, line_no, list_transform(t, lambda s: CAST(s AS DOUBLE)) AS x FROM (
        SELECT file_name, line_no, list_filter(regexp_split_to_array(line, '\s+'), lambda s: s <> '') AS t FROM point_lines
    ) WHERE len(t) = 2 AND list_bool_and(list_transform(t, lambda s: regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
), c AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres WHERE model_path = '/models/demo/fcm'
), u_d AS (
    SELECT p.file_name, p.line_no, c.cluster_id, c.centre, list_distance(p.x, c.centre) AS d FROM demo p CROSS JOIN c c
), u_a AS (
    SELECT file_name, line_no, min(d) AS dmin, count(CASE WHEN d = 0 THEN 1 END) AS z FROM u_d GROUP BY file_name, line_no
), u_r AS (
    SELECT x.*, a.dmin, a.z, CASE WHEN a.dmin > 0 THEN pow(a.dmin / x.d, 2) END AS r
    FROM u_d x JOIN u_a a USING (file_name, line_no)
), u_t AS (
    SELECT file_name, line_no, sum(r) AS t FROM u_r GROUP BY file_name, line_no
), u AS (
    SELECT r.file_name, r.line_no, r.cluster_id, r.centre, r.d,
        CASE WHEN r.dmin = 0 THEN CASE WHEN r.d = 0 THEN 1.0 / r.z ELSE 0.0 END ELSE r.r / t.t END AS u
    FROM u_r r JOIN u_t t USING (file_name, line_no)
),
sums AS (
    SELECT u.cluster_id, i, sum(u.u * u.u * p.x[i]) AS s
    FROM u JOIN demo p USING (file_name, line_no) CROSS JOIN range(1, 3) r(i) GROUP BY ALL
),
w AS (SELECT cluster_id, sum(u * u) AS weight FROM u GROUP BY cluster_id)
SELECT c.cluster_id,
    CASE WHEN w.weight > 0 THEN list(s.s / w.weight ORDER BY s.i) ELSE any_value(c.centre) END AS centre,
    coalesce(w.weight, 0.0) AS weight
FROM c LEFT JOIN w USING (cluster_id) LEFT JOIN sums s USING (cluster_id)
GROUP BY c.cluster_id, w.weight
