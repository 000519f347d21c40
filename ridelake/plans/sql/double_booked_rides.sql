, timed AS (
  SELECT id, driver_id, date_time, date_time + to_seconds(duration) AS ends
  FROM clean_rides WHERE NOT cancelled AND date_time IS NOT NULL AND duration IS NOT NULL
)
SELECT r.id AS ride_id, r.driver_id, r.date_time, count(*) AS running_rides, max(e.ends) AS free_at
FROM timed r JOIN timed e ON e.driver_id = r.driver_id AND e.ends > r.date_time
  AND (e.date_time < r.date_time OR e.date_time = r.date_time AND e.id < r.id)
GROUP BY ALL
