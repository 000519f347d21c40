SELECT student,
  CAST(floor(home_lat * 100) AS DOUBLE) / 100 AS cell_lat,
  CAST(floor(home_lon * 100) AS DOUBLE) / 100 AS cell_lon,
  count(*) AS riders
FROM clean_riders WHERE home_lat IS NOT NULL AND home_lon IS NOT NULL GROUP BY 1, 2, 3
