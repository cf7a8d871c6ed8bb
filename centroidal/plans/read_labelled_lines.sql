-- Labelled CSV lines as points with their cluster id.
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
)
SELECT file_name, line_no, x, cluster_id FROM kept WHERE cluster_id IS NOT NULL
