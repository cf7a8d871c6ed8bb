-- The ten named features of every record with at least 48 fields.
WITH split AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM event_lines
)
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS event_id,
    CASE WHEN regexp_full_match(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS fraction_date,
    CASE WHEN regexp_full_match(regexp_replace(f[31], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[31], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS goldstein_scale,
    CASE WHEN regexp_full_match(regexp_replace(f[32], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[32], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num_mentions,
    CASE WHEN regexp_full_match(regexp_replace(f[33], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[33], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num_sources,
    CASE WHEN regexp_full_match(regexp_replace(f[34], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[34], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num_articles,
    CASE WHEN regexp_full_match(regexp_replace(f[35], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[35], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS avg_tone,
    CASE WHEN regexp_full_match(regexp_replace(f[40], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[40], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS actor1_lat,
    CASE WHEN regexp_full_match(regexp_replace(f[41], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[41], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS actor1_long,
    CASE WHEN regexp_full_match(regexp_replace(f[47], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[47], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS actor2_lat,
    CASE WHEN regexp_full_match(regexp_replace(f[48], '^\s+|\s+$', '', 'g'), '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)') THEN CAST(regexp_replace(f[48], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS actor2_long
FROM split WHERE len(f) >= 48
