-- Count, non-finite count, mean, spread and range of stored scores per run.
WITH v AS (
    SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS run_path,
        CAST(regexp_replace(line, '^\s+|\s+$', '', 'g') AS DOUBLE) AS value
    FROM score_lines WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
)
SELECT run_path, string_split(run_path, '/')[3] AS measure, count(value) AS n,
    count(CASE WHEN NOT isfinite(value) THEN 1 END) AS non_finite,
    avg(CASE WHEN isfinite(value) THEN value END) AS mean,
    stddev_samp(CASE WHEN isfinite(value) THEN value END) AS stddev,
    min(CASE WHEN isfinite(value) THEN value END) AS min,
    max(CASE WHEN isfinite(value) THEN value END) AS max
FROM v GROUP BY run_path
