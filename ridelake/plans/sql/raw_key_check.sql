SELECT 'drivers' AS table_name, 'id' AS key_column, count(*) AS rows, count(*) - count(id) AS nulls,
  count(DISTINCT id) AS distinct_keys, (count(*) - count(id) = 0 AND count(DISTINCT id) = count(*)) AS is_key FROM drivers
UNION ALL
SELECT 'riders', 'id', count(*), count(*) - count(id), count(DISTINCT id), (count(*) - count(id) = 0 AND count(DISTINCT id) = count(*)) FROM riders
UNION ALL
SELECT 'rides', 'id', count(*), count(*) - count(id), count(DISTINCT id), (count(*) - count(id) = 0 AND count(DISTINCT id) = count(*)) FROM rides
UNION ALL
SELECT 'ride_reviews', 'ride_id', count(*), count(*) - count(ride_id), count(DISTINCT ride_id), (count(*) - count(ride_id) = 0 AND count(DISTINCT ride_id) = count(*)) FROM ride_reviews
UNION ALL
SELECT 'demographics', 'block_group', count(*), count(*) - count(block_group), count(DISTINCT block_group), (count(*) - count(block_group) = 0 AND count(DISTINCT block_group) = count(*)) FROM demographics
UNION ALL
SELECT 'weather', 'Date', count(*), count(*) - count("Date"), count(DISTINCT "Date"), (count(*) - count("Date") = 0 AND count(DISTINCT "Date") = count(*)) FROM weather
