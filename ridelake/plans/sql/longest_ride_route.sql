, longest AS (
  SELECT id FROM clean_rides WHERE distance IS NOT NULL ORDER BY distance DESC, id ASC LIMIT 1
), steps AS (
  SELECT DISTINCT s.* FROM ride_routes s JOIN longest l ON s.ride_id = l.id
)
SELECT ride_id, CAST(step_id AS INTEGER) AS step, lat, lon, distance,
  min(lat) OVER () AS min_lat, max(lat) OVER () AS max_lat,
  min(lon) OVER () AS min_lon, max(lon) OVER () AS max_lon
FROM steps ORDER BY step
