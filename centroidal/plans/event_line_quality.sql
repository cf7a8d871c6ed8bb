-- Lines and first line number per file and line class.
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
)
SELECT file_name, class, count(*) AS lines, min(line_no) AS first_line_no
FROM classified GROUP BY file_name, class
