SELECT id AS driver_id, rides, stars,
  CASE WHEN rides > 0 AND stars >= 0
       THEN CAST((2 * CAST(stars AS BIGINT) * 100 + rides) // (2 * CAST(rides AS BIGINT)) AS DOUBLE) / 100 END AS mean_stars
FROM clean_drivers
