-- Points drawn by the MD5 rule with fraction 0.01, seed 7, replicate 0.
SELECT point_id, event_id, x FROM event_points
WHERE ('0x' || substr(md5('7' || ':' || '0' || ':' || point_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.01
