, done AS (SELECT * FROM clean_rides WHERE NOT cancelled AND date_time IS NOT NULL)
SELECT r.id AS ride_id, r.star_rating,
  (SELECT count(*) FROM done e WHERE e.driver_id = r.driver_id AND e.date_time < r.date_time) AS driver_rides,
  (SELECT avg(e.star_rating) FROM done e WHERE e.driver_id = r.driver_id AND e.date_time < r.date_time) AS driver_mean_rating,
  (SELECT count(*) FROM done e WHERE e.rider_id = r.rider_id AND e.date_time < r.date_time) AS rider_rides,
  (SELECT avg(e.star_rating) FROM done e WHERE e.rider_id = r.rider_id AND e.date_time < r.date_time) AS rider_mean_rating,
  (SELECT count(*) FROM done e WHERE e.driver_id = r.driver_id AND e.rider_id = r.rider_id AND e.date_time < r.date_time) AS pair_rides,
  (SELECT date_diff('minute', max(e.date_time), r.date_time) FROM done e
   WHERE e.rider_id = r.rider_id AND e.date_time < r.date_time) AS rider_idle_minutes
FROM done r
