-- Ordered pairs of different centres of every usable model.
WITH info AS (
    SELECT model_path,
        count(DISTINCT cluster_id) = count(*) AND min(len(centre)) = max(len(centre))
        AND bool_and(list_bool_and(list_transform(centre, lambda v: coalesce(isfinite(v), false)))) AS usable
    FROM model_centres GROUP BY model_path
), models AS (
    SELECT m.model_path, CAST(m.cluster_id AS BIGINT) AS cluster_id, m.centre
    FROM model_centres m JOIN info USING (model_path) WHERE info.usable
)
SELECT a.model_path, a.cluster_id AS cluster_i, b.cluster_id AS cluster_j, list_distance(a.centre, b.centre) AS distance
FROM models a JOIN models b ON a.model_path = b.model_path AND a.cluster_id <> b.cluster_id
