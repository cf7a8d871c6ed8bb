-- Size and mean vector per labelled cluster, noise included.
WITH body AS (
    SELECT file_name, line_no, list_transform(string_split(line, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS f
    FROM labelled_lines WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), kept AS (
    SELECT file_name, line_no,
        list_transform(f[1:len(f) - 1], lambda s: CAST(s AS DOUBLE)) AS x,
        TRY_CAST(f[len(f)] AS BIGINT) AS cluster_id
    FROM body
    WHERE len(f) >= 2 AND regexp_full_match(f[len(f)], '[+-]?[0-9]+')
      AND list_bool_and(list_transform(f[1:len(f) - 1], lambda s: regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
),
slots AS (
    SELECT cluster_id, i, avg(x[i]) AS m
    FROM kept CROSS JOIN range(1, 3) r(i) WHERE cluster_id IS NOT NULL GROUP BY cluster_id, i
)
SELECT k.cluster_id, k.size, list(s.m ORDER BY s.i) AS centre
FROM (SELECT cluster_id, count(*) AS size FROM kept WHERE cluster_id IS NOT NULL GROUP BY cluster_id) k
JOIN slots s USING (cluster_id)
GROUP BY k.cluster_id, k.size
