SELECT rider_id, count(*) AS rides, avg(CAST(distance AS DOUBLE)) AS mean_distance,
  stddev_samp(CAST(distance AS DOUBLE)) AS sd_distance
FROM clean_rides GROUP BY rider_id
ORDER BY rides DESC, rider_id ASC
