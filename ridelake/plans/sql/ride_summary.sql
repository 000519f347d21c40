, long AS (
  SELECT 'utc_offset' AS "column", CAST(utc_offset AS DOUBLE) AS v FROM clean_rides
  UNION ALL SELECT 'distance', CAST(distance AS DOUBLE) FROM clean_rides
  UNION ALL SELECT 'duration', CAST(duration AS DOUBLE) FROM clean_rides
  UNION ALL SELECT 'star_rating', CAST(star_rating AS DOUBLE) FROM clean_rides
  UNION ALL SELECT 'origin_lat', CAST(origin_lat AS DOUBLE) FROM clean_rides
  UNION ALL SELECT 'origin_lon', CAST(origin_lon AS DOUBLE) FROM clean_rides
  UNION ALL SELECT 'dest_lat', CAST(dest_lat AS DOUBLE) FROM clean_rides
  UNION ALL SELECT 'dest_lon', CAST(dest_lon AS DOUBLE) FROM clean_rides
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY "column"
