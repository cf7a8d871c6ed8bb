-- Lines with exactly two finite numbers as two-dimensional points.
WITH tok AS (
    SELECT file_name, line_no, list_filter(regexp_split_to_array(line, '\s+'), lambda s: s <> '') AS t FROM point_lines
)
SELECT file_name, line_no, list_transform(t, lambda s: CAST(s AS DOUBLE)) AS x
FROM tok
WHERE len(t) = 2 AND list_bool_and(list_transform(t, lambda s: regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
