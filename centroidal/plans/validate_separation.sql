-- Separation of the full k-means model, repeated for each of 100 replicates.
WITH centres AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/KMeans/1.0/1451606400000'
),
reps AS (SELECT CAST(range AS INTEGER) AS replicate FROM range(1, 101)),
k AS (SELECT count(*) AS k FROM centres),
pairs AS (SELECT sum(list_distance(a.centre, b.centre)) AS s FROM centres a JOIN centres b ON a.cluster_id <> b.cluster_id)
SELECT 'separation' AS measure, r.replicate,
    CASE WHEN k.k > 1 THEN 2.0 / (k.k * k.k - k.k) * coalesce(p.s, 0) END AS value, 'KMeans' AS algorithm, 1.0::DOUBLE AS fraction, 1451606400000::BIGINT AS run_id
FROM reps r, k, pairs p
