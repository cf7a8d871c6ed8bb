-- The density model's centres without cluster 0.
SELECT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
WHERE model_path = '/models/DBScan/0.001/1452384000000' AND cluster_id <> 0
