-- The three most frequent actor-1 locations per cluster of the full k-means model.
WITH split AS (
    SELECT file_name, line_no, line, string_split(line, chr(9)) AS f FROM event_lines
), sel AS (
    SELECT *, [f[5], f[31], f[32], f[33], f[34], f[35], f[40], f[41], f[47], f[48]] AS raw FROM split
), txt AS (
    SELECT *, list_transform(raw, lambda v: regexp_replace(v, '^\s+|\s+$', '', 'g')) AS t FROM sel
), classified AS (
    SELECT *,
        CASE
            WHEN replace(replace(line, ' ', ''), chr(13), '') = '' THEN 'blank'
            WHEN len(f) < 48 THEN 'short'
            WHEN list_contains(raw, '') THEN 'incomplete'
            WHEN NOT list_bool_and(list_transform(t, lambda v: coalesce(regexp_full_match(v, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)'), false))) THEN 'non_numeric'
            WHEN NOT list_bool_and(list_transform(t, lambda v: coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false))) THEN 'non_finite'
            ELSE 'ok'
        END AS class,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS event_id
    FROM txt
), centres AS (
    SELECT DISTINCT CAST(cluster_id AS BIGINT) AS cluster_id, centre FROM model_centres
    WHERE model_path = '/models/KMeans/1.0/1451606400000'
),
okp AS (
    SELECT file_name, line_no, event_id, f, list_transform(t, lambda v: CAST(v AS DOUBLE)) AS x FROM classified WHERE class = 'ok'
),
labelled AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, c.cluster_id, list_distance(p.x, c.centre) AS distance,
            row_number() OVER (PARTITION BY p.file_name, p.line_no ORDER BY list_distance(p.x, c.centre), c.cluster_id) AS rn
        FROM okp p CROSS JOIN centres c
    ) WHERE rn = 1
),
counts AS (SELECT cluster_id, f[37] AS location, count(*) AS lines FROM labelled GROUP BY cluster_id, f[37]),
ranked AS (
    SELECT cluster_id, CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY lines DESC, location COLLATE "binary") AS INTEGER) AS rank,
        location, lines FROM counts
)
SELECT * FROM ranked WHERE rank <= 3
