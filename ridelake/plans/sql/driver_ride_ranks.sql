SELECT id AS ride_id, driver_id, distance,
  CAST(rank() OVER v AS INTEGER) AS rank,
  CAST(dense_rank() OVER v AS INTEGER) AS dense_rank,
  percent_rank() OVER v AS percent_rank,
  cume_dist() OVER v AS cume_dist,
  CAST(ntile(4) OVER w AS INTEGER) AS quartile,
  lag(distance, 1) OVER w AS prev_distance,
  lead(distance, 2) OVER w AS next2_distance
FROM clean_rides WHERE distance IS NOT NULL
WINDOW v AS (PARTITION BY driver_id ORDER BY distance DESC),
       w AS (PARTITION BY driver_id ORDER BY distance DESC, id ASC)
