, rated AS (
  SELECT driver_id, star_rating,
    avg(star_rating) OVER (PARTITION BY driver_id ORDER BY date_time, id
                           ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving,
    row_number() OVER (PARTITION BY driver_id ORDER BY date_time DESC, id DESC) AS rnd
  FROM clean_rides WHERE star_rating IS NOT NULL AND date_time IS NOT NULL
)
SELECT driver_id, count(*) AS reports, avg(star_rating) AS mean_rating,
  max(CASE WHEN rnd = 1 THEN moving END) AS latest_moving_mean
FROM rated GROUP BY driver_id
