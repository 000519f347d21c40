, c AS (
  SELECT 'rides.driver_id' AS reference, CAST(driver_id AS VARCHAR) AS k FROM clean_rides
  UNION ALL SELECT 'rides.rider_id' AS reference, CAST(rider_id AS VARCHAR) AS k FROM clean_rides
  UNION ALL SELECT 'ride_routes.ride_id' AS reference, CAST(ride_id AS VARCHAR) AS k FROM (SELECT DISTINCT ride_id, step_id FROM ride_routes)
  UNION ALL SELECT 'ride_reviews.ride_id' AS reference, CAST(ride_id AS VARCHAR) AS k FROM clean_reviews
  UNION ALL SELECT 'drivers.home_block' AS reference, CAST(substr(home_block, 1, 12) AS VARCHAR) AS k FROM drivers
  UNION ALL SELECT 'riders.home_block' AS reference, CAST(substr(home_block, 1, 12) AS VARCHAR) AS k FROM riders
  UNION ALL SELECT 'rides.date_time' AS reference, CAST(CAST(date_time AS DATE) AS VARCHAR) AS k FROM clean_rides),
p AS (
  SELECT 'rides.driver_id' AS reference, CAST(id AS VARCHAR) AS k FROM drivers
  UNION ALL SELECT 'rides.rider_id' AS reference, CAST(id AS VARCHAR) AS k FROM riders
  UNION ALL SELECT 'ride_routes.ride_id' AS reference, CAST(id AS VARCHAR) AS k FROM clean_rides
  UNION ALL SELECT 'ride_reviews.ride_id' AS reference, CAST(id AS VARCHAR) AS k FROM clean_rides
  UNION ALL SELECT 'drivers.home_block' AS reference, CAST(block_group AS VARCHAR) AS k FROM demographics
  UNION ALL SELECT 'riders.home_block' AS reference, CAST(block_group AS VARCHAR) AS k FROM demographics
  UNION ALL SELECT 'rides.date_time' AS reference, CAST("Date" AS VARCHAR) AS k FROM weather)
SELECT c.reference, count(*) AS child_rows, count(*) FILTER (c.k IS NULL) AS null_keys,
  count(*) FILTER (c.k IS NOT NULL AND u.k IS NULL) AS orphan_rows,
  count(DISTINCT c.k) FILTER (u.k IS NULL) AS orphan_keys,
  any_value((SELECT count(*) FROM p WHERE p.reference = c.reference AND NOT EXISTS (
    SELECT 1 FROM c AS used WHERE used.reference = p.reference AND used.k = p.k))) AS unused_parents
FROM c LEFT JOIN (SELECT DISTINCT reference, k FROM p) u ON u.reference = c.reference AND u.k = c.k
GROUP BY c.reference
