-- Largest signed and absolute membership change from the demo fuzzy model to the demo k-means model.
WITH demo AS (
    SELECT file_name, line_no, list_transform(t, lambda s: CAST(s AS DOUBLE)) AS x FROM (
        SELECT file_name, line_no, list_filter(regexp_split_to_array(line, '\s+'), lambda s: s <> '') AS t FROM point_lines
    ) WHERE len(t) = 2 AND list_bool_and(list_transform(t, lambda s: regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
),
c_old AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres WHERE model_path = '/models/demo/fcm'
), u_old_d AS (
    SELECT p.file_name, p.line_no, c.cluster_id, c.centre, list_distance(p.x, c.centre) AS d FROM demo p CROSS JOIN c_old c
), u_old_a AS (
    SELECT file_name, line_no, min(d) AS dmin, count(CASE WHEN d = 0 THEN 1 END) AS z FROM u_old_d GROUP BY file_name, line_no
), u_old_r AS (
    SELECT x.*, a.dmin, a.z, CASE WHEN a.dmin > 0 THEN pow(a.dmin / x.d, 2) END AS r
    FROM u_old_d x JOIN u_old_a a USING (file_name, line_no)
), u_old_t AS (
    SELECT file_name, line_no, sum(r) AS t FROM u_old_r GROUP BY file_name, line_no
), u_old AS (
    SELECT r.file_name, r.line_no, r.cluster_id, r.centre, r.d,
        CASE WHEN r.dmin = 0 THEN CASE WHEN r.d = 0 THEN 1.0 / r.z ELSE 0.0 END ELSE r.r / t.t END AS u
    FROM u_old_r r JOIN u_old_t t USING (file_name, line_no)
),
c_new AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres WHERE model_path = '/models/demo/kmeans'
), u_new_d AS (
    SELECT p.file_name, p.line_no, c.cluster_id, c.centre, list_distance(p.x, c.centre) AS d FROM demo p CROSS JOIN c_new c
), u_new_a AS (
    SELECT file_name, line_no, min(d) AS dmin, count(CASE WHEN d = 0 THEN 1 END) AS z FROM u_new_d GROUP BY file_name, line_no
), u_new_r AS (
    SELECT x.*, a.dmin, a.z, CASE WHEN a.dmin > 0 THEN pow(a.dmin / x.d, 2) END AS r
    FROM u_new_d x JOIN u_new_a a USING (file_name, line_no)
), u_new_t AS (
    SELECT file_name, line_no, sum(r) AS t FROM u_new_r GROUP BY file_name, line_no
), u_new AS (
    SELECT r.file_name, r.line_no, r.cluster_id, r.centre, r.d,
        CASE WHEN r.dmin = 0 THEN CASE WHEN r.d = 0 THEN 1.0 / r.z ELSE 0.0 END ELSE r.r / t.t END AS u
    FROM u_new_r r JOIN u_new_t t USING (file_name, line_no)
)
SELECT max(change) AS delta, max(abs(change)) AS abs_delta FROM (
    SELECT coalesce(n.u, 0) - coalesce(o.u, 0) AS change
    FROM (SELECT file_name, line_no, cluster_id, sum(u) AS u FROM u_new GROUP BY ALL) n
    FULL JOIN (SELECT file_name, line_no, cluster_id, sum(u) AS u FROM u_old GROUP BY ALL) o USING (file_name, line_no, cluster_id)
)
