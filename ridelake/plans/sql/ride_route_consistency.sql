, t AS (
  SELECT ride_id, count(*) AS steps, CAST(sum(distance) AS BIGINT) AS step_distance,
    CAST(sum(duration) AS BIGINT) AS step_duration
  FROM (SELECT DISTINCT * FROM ride_routes) GROUP BY ride_id
)
SELECT t.ride_id, t.steps, t.step_distance, t.step_duration, r.distance, r.duration,
  coalesce(t.step_distance = r.distance AND t.step_duration = r.duration, false) AS consistent
FROM t LEFT JOIN clean_rides r ON r.id = t.ride_id
