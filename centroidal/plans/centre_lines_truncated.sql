-- Every centre as tab-separated whole numbers truncated toward zero.
SELECT model_path, cluster_id,
    array_to_string(list_transform(centre, lambda v: CAST(CAST(trunc(v) AS BIGINT) AS VARCHAR)), chr(9)) AS line
FROM model_centres
