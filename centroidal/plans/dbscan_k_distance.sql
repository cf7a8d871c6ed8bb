-- Distance from each demo point to its 96th nearest demo point, itself included.
WITH demo AS (
    SELECT file_name, line_no, list_transform(t, lambda s: CAST(s AS DOUBLE)) AS x FROM (
        SELECT file_name, line_no, list_filter(regexp_split_to_array(line, '\s+'), lambda s: s <> '') AS t FROM point_lines
    ) WHERE len(t) = 2 AND list_bool_and(list_transform(t, lambda s: regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
),
d AS (
    SELECT a.file_name, a.line_no, list_distance(a.x, b.x) AS dist,
        row_number() OVER (PARTITION BY a.file_name, a.line_no ORDER BY list_distance(a.x, b.x)) AS rn
    FROM demo a CROSS JOIN demo b
)
SELECT p.file_name, p.line_no, d.dist AS kdist
FROM demo p LEFT JOIN d ON d.file_name = p.file_name AND d.line_no = p.line_no AND d.rn = 96
