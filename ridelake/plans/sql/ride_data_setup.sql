SELECT 'clean_drivers' AS output, count(*) AS row_count FROM clean_drivers
UNION ALL SELECT 'clean_riders', count(*) FROM clean_riders
UNION ALL SELECT 'clean_rides', count(*) FROM clean_rides
UNION ALL SELECT 'clean_ride_routes', count(*) FROM (SELECT DISTINCT * FROM ride_routes)
UNION ALL SELECT 'clean_ride_reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'clean_weather', count(*) FROM weather
UNION ALL SELECT 'clean_demographics', count(*) FROM demographics
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'joined_all', count(*) FROM joined
