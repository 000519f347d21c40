SELECT id AS ride_id, rider_id,
  count(*) OVER w AS running_rides,
  CAST(sum(distance) OVER w AS BIGINT) AS running_distance
FROM clean_rides WHERE date_time IS NOT NULL
WINDOW w AS (PARTITION BY rider_id ORDER BY date_time, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
