-- Per feature slot: finite count, non-finite count, range, mean and sample spread.
WITH names(slot, feature) AS (VALUES (0, 'fraction_date'), (1, 'goldstein_scale'), (2, 'num_mentions'), (3, 'num_sources'), (4, 'num_articles'), (5, 'avg_tone'), (6, 'actor1_lat'), (7, 'actor1_long'), (8, 'actor2_lat'), (9, 'actor2_long')),
vals AS (
    SELECT s.slot, e.x[s.slot + 1] AS v FROM event_points e CROSS JOIN names s
)
SELECT CAST(n.slot AS INTEGER) AS slot, n.feature,
    count(CASE WHEN isfinite(v) THEN v END) AS n,
    count(CASE WHEN v IS NOT NULL AND NOT isfinite(v) THEN 1 END) AS non_finite,
    min(CASE WHEN isfinite(v) THEN v END) AS min,
    max(CASE WHEN isfinite(v) THEN v END) AS max,
    avg(CASE WHEN isfinite(v) THEN v END) AS mean,
    stddev_samp(CASE WHEN isfinite(v) THEN v END) AS stddev
FROM names n LEFT JOIN vals USING (slot)
GROUP BY n.slot, n.feature
