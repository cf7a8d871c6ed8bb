-- Centre model of the demo points' density clustering, noise centre included.
WITH RECURSIVE demo AS (
    SELECT file_name, line_no, list_transform(t, lambda s: CAST(s AS DOUBLE)) AS x FROM (
        SELECT file_name, line_no, list_filter(regexp_split_to_array(line, '\s+'), lambda s: s <> '') AS t FROM point_lines
    ) WHERE len(t) = 2 AND list_bool_and(list_transform(t, lambda s: regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
),
ids AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS id FROM demo),
nb AS (SELECT a.id AS a, b.id AS b FROM ids a JOIN ids b ON list_distance(a.x, b.x) <= 30000),
cnt AS (SELECT a AS id, count(*) AS neighbours FROM nb GROUP BY a),
core AS (SELECT id FROM cnt WHERE neighbours >= 96),
edges AS (SELECT nb.a, nb.b FROM nb JOIN core ca ON nb.a = ca.id JOIN core cb ON nb.b = cb.id),
reach(id, root) AS (
    SELECT id, id FROM core
    UNION
    SELECT e.b, r.root FROM reach r JOIN edges e ON r.id = e.a
),
comp AS (SELECT id, min(root) AS root FROM reach GROUP BY id),
numbers AS (SELECT root, dense_rank() OVER (ORDER BY root) AS cluster FROM (SELECT DISTINCT root FROM comp)),
core_cluster AS (SELECT c.id, n.cluster FROM comp c JOIN numbers n USING (root)),
border AS (
    SELECT nb.a AS id, min(cc.cluster) AS cluster
    FROM nb JOIN core_cluster cc ON nb.b = cc.id
    WHERE nb.a NOT IN (SELECT id FROM core) GROUP BY nb.a
),
labels AS (
    SELECT i.file_name, i.line_no, i.x, cnt.neighbours,
        CASE WHEN cc.cluster IS NOT NULL THEN 'core' WHEN b.cluster IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
        cc.cluster AS core_cluster, b.cluster AS border_cluster
    FROM ids i JOIN cnt ON cnt.id = i.id
    LEFT JOIN core_cluster cc ON cc.id = i.id LEFT JOIN border b ON b.id = i.id
), slots AS (
    SELECT CAST(coalesce(core_cluster, border_cluster, 0) AS BIGINT) AS cluster_id, i, avg(x[i]) AS m
    FROM labels CROSS JOIN range(1, 3) r(i) GROUP BY ALL
), sizes AS (
    SELECT CAST(coalesce(core_cluster, border_cluster, 0) AS BIGINT) AS cluster_id, count(*) AS size FROM labels GROUP BY ALL
)
SELECT s.cluster_id, s.size, list(m.m ORDER BY m.i) AS centre FROM sizes s JOIN slots m USING (cluster_id)
GROUP BY s.cluster_id, s.size
