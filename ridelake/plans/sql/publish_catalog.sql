SELECT 'drivers' AS table_name, count(*) AS row_count FROM clean_drivers
UNION ALL SELECT 'riders', count(*) FROM clean_riders
UNION ALL SELECT 'rides', count(*) FROM clean_rides
UNION ALL SELECT 'ride_reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'joined', count(*) FROM joined
