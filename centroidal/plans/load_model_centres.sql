-- Centres of the full k-means model with its run identity.
SELECT CASE WHEN regexp_full_match(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)') THEN regexp_extract(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)', 1) END AS algorithm, CASE WHEN regexp_full_match(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)') THEN TRY_CAST(regexp_extract(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)', 2) AS DOUBLE) END AS fraction, CASE WHEN regexp_full_match(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)') THEN TRY_CAST(regexp_extract(model_path, '/models/([^/]+)/([0-9.]+)/([0-9]+)', 3) AS BIGINT) END AS run_id, CAST(cluster_id AS BIGINT) AS cluster_id, centre
FROM model_centres WHERE model_path = '/models/KMeans/1.0/1451606400000'
