-- Twice the mean distance between different centres, per usable model.
WITH info AS (
    SELECT model_path,
        count(DISTINCT cluster_id) = count(*) AND min(len(centre)) = max(len(centre))
        AND bool_and(list_bool_and(list_transform(centre, lambda v: coalesce(isfinite(v), false)))) AS usable
    FROM model_centres GROUP BY model_path
), models AS (
    SELECT m.model_path, CAST(m.cluster_id AS BIGINT) AS cluster_id, m.centre
    FROM model_centres m JOIN info USING (model_path) WHERE info.usable
),
k AS (SELECT model_path, count(*) AS k FROM models GROUP BY model_path),
pairs AS (
    SELECT a.model_path, sum(list_distance(a.centre, b.centre)) AS s
    FROM models a JOIN models b ON a.model_path = b.model_path AND a.cluster_id <> b.cluster_id
    GROUP BY a.model_path
)
SELECT k.model_path, CAST(k.k AS INTEGER) AS k,
    CASE WHEN k.k > 1 THEN 2.0 / (k.k * k.k - k.k) * coalesce(p.s, 0) END AS value,
    CASE WHEN k.k > 1 THEN 1.0 / (k.k * k.k - k.k) * coalesce(p.s, 0) END AS unordered
FROM k LEFT JOIN pairs p USING (model_path)
