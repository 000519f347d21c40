SELECT id AS ride_id,
  CAST((2 * CAST(distance AS BIGINT) * 100000 + 1609344) // (2 * 1609344) AS DOUBLE) / 100 AS miles,
  CAST((2 * CAST(duration AS BIGINT) * 10 + 60) // 120 AS DOUBLE) / 10 AS minutes
FROM clean_rides
