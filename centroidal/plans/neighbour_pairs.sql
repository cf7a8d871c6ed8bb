-- Ordered pairs of different demo points within distance 2000, by brute force.
WITH demo AS (
    SELECT file_name, line_no, list_transform(t, lambda s: CAST(s AS DOUBLE)) AS x FROM (
        SELECT file_name, line_no, list_filter(regexp_split_to_array(line, '\s+'), lambda s: s <> '') AS t FROM point_lines
    ) WHERE len(t) = 2 AND list_bool_and(list_transform(t, lambda s: regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
)
SELECT a.file_name AS file_name_a, a.line_no AS line_no_a, b.file_name AS file_name_b, b.line_no AS line_no_b,
    list_distance(a.x, b.x) AS distance
FROM demo a JOIN demo b
    ON list_distance(a.x, b.x) <= 2000 AND NOT (a.file_name = b.file_name AND a.line_no = b.line_no)
